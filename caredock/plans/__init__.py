"""The warehouse jobs: cleaning, dimensions, facts, reports and loads.

Each module offers DataFrame functions (taking and returning DataFrames) and
``*_job(spark, root)`` functions that read the raw feeds under ``root`` and
run one job end to end. Expected-result SQL constants (DuckDB dialect, over the raw
feeds registered under their table names) state what several jobs return and
back the tests.
"""
