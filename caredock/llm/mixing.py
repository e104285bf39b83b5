"""Mixing sources to target weights by nested hash thresholds, without sorting.

Every document gets a hash of its id. Sizes are summed by source and hash
bucket; the running sum shows in which bucket a source's budget ends, and only
that bucket is divided again. A document is taken when its hash lies below its
source's threshold, so a rerun takes the same documents and a larger budget
takes a superset. Targets above a source's size repeat its documents.

Defined cases: a null text has size 0. Null is a source of its own, last in
order. Documents with one id share a hash and are taken together. Sources
without words have target 0. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caredock.llm.tables import SPACE, read_table, stored

BITS = 15  # of the hash, decided by each level of buckets
LEVELS = 4


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """One row per source: its size and the target its weight gives it.

    Sources take the weights in turn, by code point. All targets together are
    the size of all documents. No target exceeds ``max_repeats`` times its
    source; the excess is shared by weight among the others. With sources
    ordered by size over weight, those that are capped come first, so the
    share of the rest follows from running sums over the one-row-per-source table.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        ((F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1).cast("int"),
    )
    weighted = per_source.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(max_repeats))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    shares = (
        weighted.withColumn("total", F.sum("source_size").over(everything))
        .withColumn("left", F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn(
            "left_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
        )
        .withColumn("rate", F.col("left") / F.col("left_weight"))
        .withColumn("open", F.col("rate") * F.col("weight") <= F.col("cap"))
        .withColumn("level", F.min(F.when(F.col("open"), F.struct(F.col("cap") / F.col("weight"), "rate"))).over(everything))
    )
    target = F.least(F.col("cap"), F.coalesce(F.col("level.rate") * F.col("weight"), F.col("cap")))
    return shares.select("source", "source_size", target.alias("target"))


def thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: full repeats and the hash below which a document is taken once more.

    Each level sums sizes into 32,768 buckets of the hash range still open and
    keeps the one where the budget ends; after the last, the boundary is one
    document, which is taken when that comes nearer to the target.
    """
    state = targets.where("source_size > 0").select(
        F.coalesce("source", F.lit("")).alias("_key"),
        F.col("source").isNull().alias("_null"),
        F.floor(F.col("target") / F.col("source_size")).cast("long").alias("repeats"),
        F.expr("least(target - floor(target / source_size) * source_size, source_size - 0.5)").alias("left"),
        F.lit(0).cast("long").alias("prefix"),
    )
    state = stored(state, "mix-level")
    for level in range(LEVELS):
        shift = BITS * (LEVELS - 1 - level)
        inside = sized.join(state, ["_key", "_null"]).where(
            F.shiftright("_hash", shift + BITS) == F.col("prefix")
        )
        buckets = inside.groupBy("_key", "_null", F.shiftright("_hash", shift).alias("bucket")).agg(F.sum("size").alias("s"))
        upto = Window.partitionBy("_key", "_null").orderBy("bucket")
        ends = (
            buckets.withColumn("upto", F.sum("s").over(upto))
            .join(state, ["_key", "_null"])
            .where(F.col("upto") > F.col("left"))
            .groupBy("_key", "_null")
            .agg(F.min(F.struct("bucket", (F.col("upto") - F.col("s")).alias("before"), "s")).alias("b"))
        )
        last = level == LEVELS - 1
        nearer = (F.col("b.s") - (F.col("left") - F.col("b.before")) < F.col("left") - F.col("b.before")) if last else F.lit(False)
        state = stored(
            state.join(ends, ["_key", "_null"]).select(
                "_key",
                "_null",
                "repeats",
                (F.col("left") - F.col("b.before")).alias("left"),
                (F.col("b.bucket") + nearer.cast("long")).alias("prefix"),
            ),
            "mix-level",
        )
    return state.select("_key", "_null", "repeats", F.col("prefix").alias("threshold"))


def _keyed(docs: DataFrame) -> DataFrame:
    """Add the hash that orders the documents, and a join key under which null equals null."""
    return docs.withColumns(
        {
            "_key": F.coalesce("source", F.lit("")),
            "_null": F.col("source").isNull(),
            "_hash": F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mix")), 64 - BITS * LEVELS),
        }
    )


def _cuts(sized: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Size, target, repeats and threshold of every source."""
    targets = stored(source_targets(sized, weights, max_repeats), "mix-targets")
    per_source = targets.select(
        F.coalesce("source", F.lit("")).alias("_key"), F.col("source").isNull().alias("_null"), "source_size", "target"
    )
    return stored(per_source.join(thresholds(sized, targets), ["_key", "_null"], "left"), "mix-cuts")


def _sized(docs: DataFrame) -> DataFrame:
    size = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.array_remove(F.split("text", SPACE), "")))
    return stored(_keyed(docs.select("doc_id", "source", size.cast("long").alias("size"))), "mix-sizes")


COPIES = "coalesce(repeats + CAST(_hash < threshold AS bigint), 0)"


def mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` of every document."""
    sized = _sized(docs)
    cuts = _cuts(sized, weights, max_repeats)
    return sized.join(cuts, ["_key", "_null"], "left").select(
        "doc_id", "source", "size", "source_size", "target", F.expr(COPIES).alias("copies")
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """The mix itself: each document as many times as it is taken, columns unchanged."""
    packed = _keyed(docs.select("doc_id", "source", F.struct(*docs.columns).alias("_doc")))
    return (
        packed.join(_cuts(_sized(docs), weights, max_repeats), ["_key", "_null"])
        .where(F.expr(COPIES) > 0)
        .select("_doc", F.explode(F.expr(f"sequence(1, {COPIES})")))
        .select("_doc.*")
    )


def mix_sources_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix takes."""
    docs = read_table(spark, root, "documents")
    return mix(docs).select(
        "doc_id", "size", "source_size", F.col("target").cast("double").alias("target"), (F.col("size") * F.col("copies")).alias("taken"), "source"
    )
