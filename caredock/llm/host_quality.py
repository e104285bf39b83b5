"""Quality rules with host verdicts, in DataFrame functions only.

Every document is measured by simple rules. The failures of each rule are
summed per host, and a host's failure rate is shrunk towards the rate over all
hosts with a beta prior fitted to the hosts themselves, so a host with a few
bad documents isn't condemned on thin evidence. A host whose shrunk rate is
above the limit for any rule loses all its documents.

Defined cases: a null text has no words and fails. A null host has no host
verdict; its documents stand on their own. Repeated rows are judged alike. An
empty table gives an empty result. Columns of the input that bear the name of a
measure are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caredock.llm.tables import bind, read_table, stored, words

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each rule is true for a document that fails it.
RULES = {
    "short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "2 * n_symbols > n_words",
    "duplicate_lines": "10 * n_dup_lines > n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}


def _repeated_words(tokens: Column) -> Column:
    """Words lying in a 3-word window that the text holds at least twice.

    A window's hash gives up its lowest bits, as many as the text's length
    needs, to the window's position. Equal windows are then neighbours in one
    sorted array of longs.
    """
    bits = F.coalesce(F.length(F.bin(F.size(tokens))), F.lit(0))

    def windows(b: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(tokens) - 3),
            lambda i: F.call_function(
                "shiftleft", F.call_function("shiftright", F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)), b), b
            ).bitwiseOR(i.cast("long")),
        )

    def covered(s: Column, b: Column) -> Column:
        def same(x: Column, y: Column) -> Column:
            return F.call_function("shiftright", x.bitwiseXOR(y), b) == 0

        twice = F.filter(s, lambda x, j: same(x, F.get(s, j - 1)) | same(x, F.get(s, j + 1)))
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), b) - 1
        starts = F.transform(twice, lambda x: x.bitwiseAND(mask))
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))))

    count = bind(bits, lambda b: bind(F.sort_array(windows(b)), lambda s: covered(s, b)))
    return F.coalesce(F.when(F.size(tokens) >= 3, count), F.lit(0))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the rule measures of every whole text as long columns."""
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    measures = bind(
        words(F.col(text)),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.concat_ws("", w)).cast("long").alias("word_chars"),
            F.regexp_count(value, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    kept = docs.select(*[c for c in docs.columns if c not in MEASURES], measures.alias("_measures"))
    return kept.select("*", "_measures.*").drop("_measures")


def host_rates(measured: DataFrame, host: str = "source", max_strength: float = 1000.0) -> DataFrame:
    """Each host's document count and shrunk failure rate per rule.

    The beta prior of a rule has the mean of all documents. Its strength comes
    from the spread of the hosts' rates beyond what chance alone would give
    (method of moments), up to ``max_strength`` documents when there is none.
    """
    counts = (
        measured.where(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("_host"))
        .agg(F.count("*").alias("n"), *[F.sum(F.expr(rule).cast("long")).alias(name) for name, rule in RULES.items()])
    )
    counts = stored(counts, "host-counts")
    mean = {r: f"(sum({r}) / sum(n))" for r in RULES}
    moments = counts.agg(*[F.expr(f"{mean[r]}").alias(f"m_{r}") for r in RULES]).select(F.struct("*").alias("m"))
    spread = counts.select("*", moments.scalar().alias("m")).agg(
        F.first("m").alias("m"),
        *[
            F.expr(f"sum(n * pow({r} / n - m.m_{r}, 2)) / sum(n) - count(*) * avg(m.m_{r} * (1 - m.m_{r})) / sum(n)").alias(f"v_{r}")
            for r in RULES
        ],
    )
    prior = spread.select(
        F.struct(
            *[F.col(f"m.m_{r}").alias(f"m_{r}") for r in RULES],
            *[
                F.expr(
                    f"CASE WHEN v_{r} > 0 THEN greatest(1D, least({max_strength}D, m.m_{r} * (1 - m.m_{r}) / v_{r} - 1))"
                    f" ELSE {max_strength}D END"
                ).alias(f"k_{r}")
                for r in RULES
            ],
        ).alias("p")
    )
    return counts.select("*", prior.scalar().alias("p")).select(
        "_host", "n", *[F.expr(f"({r} + p.m_{r} * p.k_{r}) / (n + p.k_{r})").alias(f"{r}_rate") for r in RULES]
    )


def judge(measured: DataFrame, host: str = "source", max_host_rate: float = 0.5) -> DataFrame:
    """Add ``base_failed``, ``host_failed`` and ``kept`` to measured documents.

    ``host_failed`` is true when the host's shrunk rate for any rule exceeds
    ``max_host_rate``. The verdicts are one row per host; Spark broadcasts them
    only when their stored size is below its threshold.
    """
    verdicts = host_rates(measured, host).select(
        "_host", (F.greatest(*[F.col(f"{r}_rate") for r in RULES], F.lit(0.0)) > max_host_rate).alias("host_failed")
    )
    plain = measured.drop("host_failed", "base_failed", "kept", "_host")
    return (
        plain.join(stored(verdicts, "host-verdicts"), plain[host] == F.col("_host"), "left")
        .drop("_host")
        .withColumn("host_failed", F.coalesce("host_failed", F.lit(False)))
        .withColumn("base_failed", F.expr(f"({RULES['short']}) OR ({RULES['repetitive']})"))
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed"))
    )


def keep_good_documents(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that pass their own rules and their host's verdict, with their columns unchanged."""
    packed = docs.select(F.struct(*docs.columns).alias("_doc"), F.col(text).alias("_text"), F.col(host).alias("_source"))
    measured = stored(measure(packed, "_text").drop("_text"), "measured")
    return judge(measured, "_source").where("kept").select("_doc.*")


def host_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Rule measures and verdict of every document, hosts being the documents' sources."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    measured = stored(measure(docs).drop("text"), "measured")
    return judge(measured).select("doc_id", *MEASURES, "base_failed", "kept", "host_failed")
