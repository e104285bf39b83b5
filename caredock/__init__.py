"""caredock: a Spark warehouse for hospital operations feeds.

The package cleans raw visit, billing, pharmacy, public-health and address
feeds, builds shared dimensions and facts from them, and reports on treatment
cost, medication replenishment and disease outbreaks. Everything is expressed
as DataFrame or Spark SQL work so Catalyst plans it and the cluster scales it.

Layout:
    functions/  column expressions (date validity, money typing, labels)
    sources/    feed readers, CSV/JDBC connectors, table writers
    operators/  reusable table operators (dedup, merges, ids, checks, history)
    plans/      the jobs: cleaning, dimensions, facts, reports, loads
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
