"""Approximate nearest neighbours by inner product with an adaptive dimension scan.

Vectors are dealt into lists around centroids. A query scans the nearest lists,
in rotated coordinates, a block of columns at a time: after each block a
hypothesis test on the partial distance abandons candidates that can't
reasonably be among the best, and only survivors get further columns. Results
carry the exact inner product of the original vectors in double precision.

One more component, sqrt(M^2 - |x|^2) with M the largest norm, turns the
largest inner product into the smallest distance. Lists are cut into blocks of
bounded size and queries into chunks, so no task holds a whole list or all
queries, however common one vector is.

Defined cases: vectors that are null, zero, of another length than most, or
hold null or non-finite components take no part, as query or as candidate. Ties
go to the smaller id. With fewer than k candidates a query gets all that its
lists hold. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caredock.llm.tables import read_table, stored

COLUMNS = 16  # per step of the scan
RESULT = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of the rows that can take part."""
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    plain = vectors.where(F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False))).where(
        F.exists("embedding", lambda x: x != 0)
    )
    sized = plain.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), F.size("embedding").alias("d"))
    usual = sized.groupBy("d").count().orderBy(F.desc("count"), "d").limit(1).select("d")
    return sized.where(F.col("d") == usual.scalar()).drop("d")


def centroids(sample: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    """k-means over a sample of vectors."""
    rng = np.random.default_rng(0)
    centres = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = _distances(sample, centres).argmin(axis=1)
        for k in range(len(centres)):
            if (mine := nearest == k).any():
                centres[k] = sample[mine].mean(axis=0)
    return centres


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a**2).sum(axis=1)[:, None] - 2 * a @ b.T + (b**2).sum(axis=1)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).reshape(len(whole), -1)


def scan(query: np.ndarray, rows: np.ndarray, k: int, slack: float) -> np.ndarray:
    """Indexes of the rows nearest to the query that survive the test at every step.

    The first rows set the threshold with their full distances. A partial
    distance over d of D columns, scaled by D / d, that exceeds the threshold by
    the factor (1 + slack / sqrt(d))^2 is very unlikely to end below it.
    """
    total = rows.shape[1]
    head = min(len(rows), max(256, 4 * k))
    full = ((rows[:head] - query) ** 2).sum(axis=1)
    limit = np.partition(full, k - 1)[k - 1] if head > k else np.inf
    alive, partial = np.arange(head, len(rows)), np.zeros(len(rows) - head)
    for at in range(0, total, COLUMNS):
        end = min(at + COLUMNS, total)
        partial = partial + ((rows[alive, at:end] - query[at:end]) ** 2).sum(axis=1)
        if end < total:
            stays = partial * (total / end) <= limit * (1 + slack / np.sqrt(end)) ** 2
            alive, partial = alive[stays], partial[stays]
    good = partial <= limit * (1 + 1e-9)
    return np.concatenate([np.flatnonzero(full <= limit * (1 + 1e-9)), alive[good]])


def nearest(
    vectors: DataFrame,
    is_query,
    k: int = 20,
    lists: int = 32,
    probes: int = 24,
    slack: float = 2.1,
    sample_rows: int = 8000,
    block_rows: int = 20_000,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the best ``k`` other rows for each row where ``is_query`` holds.

    Centroids are fitted on about ``sample_rows`` rows chosen by hash; every row is indexed.
    """
    spark = vectors.sparkSession
    rows = stored(usable(vectors), "vectors")
    count, longest = rows.agg(
        F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    ).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not count:
        return spark.createDataFrame([], schema)
    fit = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < 1e6 * sample_rows / count)
    sample = np.array([r["vector"] for r in fit.limit(2 * sample_rows).collect()])
    if not len(sample):
        sample = np.array([r["vector"] for r in rows.limit(100).collect()])
    rotation = np.linalg.qr(np.random.default_rng(1).normal(size=(sample.shape[1] + 1,) * 2))[0]

    def widened(x: np.ndarray, query: bool = False) -> np.ndarray:
        extra = np.zeros(len(x)) if query else np.sqrt(np.maximum(longest - (x**2).sum(axis=1), 0))
        return np.column_stack([x, extra])

    centres = centroids(widened(sample), lists)

    def deal(batches):
        for b in batches:
            x = widened(_matrix(b.column("vector"))) if b.num_rows else np.zeros((0, len(rotation)))
            at = _distances(x, centres).argmin(axis=1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(at)], [*b.schema.names, "list"])

    def probe(batches):
        for b in batches:
            x = widened(_matrix(b.column("vector")), True) if b.num_rows else np.zeros((0, len(rotation)))
            near = np.argsort(_distances(x, centres), axis=1)[:, :probes].astype(np.int32)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(near.tolist(), pa.list_(pa.int32()))], [*b.schema.names, "lists"])

    listed = stored(rows.mapInArrow(deal, "vec_id long, vector array<double>, list int"), "vector-lists")
    blocks = {r["list"]: -(-r["count"] // block_rows) for r in listed.groupBy("list").count().collect()}
    block_count = F.create_map(*[F.lit(int(v)) for item in blocks.items() for v in item])
    queries = rows.where(is_query)
    chunks = -(-max(1, queries.count()) // block_rows)
    base = (
        listed.withColumn("block", F.pmod(F.xxhash64("vec_id"), block_count[F.col("list")]).cast("int"))
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    )
    asked = (
        queries.mapInArrow(probe, "vec_id long, vector array<double>, lists array<int>")
        .select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int").alias("chunk"), F.explode("lists").alias("list"))
        .where(block_count[F.col("list")].isNotNull())
        .withColumn("block", F.explode(F.sequence(F.lit(0), block_count[F.col("list")] - 1)))
    )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if left.num_rows and right.num_rows:
            left = left.sort_by("vec_id")  # so that of equal vectors the smaller ids come first
            ids, exact, asked_exact = left["vec_id"].to_numpy(), _matrix(left["vector"]), _matrix(right["vector"])
            turned, turned_queries = widened(exact) @ rotation, widened(asked_exact, True) @ rotation
            for query_id, q, t in zip(right["vec_id"].to_numpy(), asked_exact, turned_queries):
                found = scan(t, turned, k + 1, slack)
                found = found[ids[found] != query_id]
                score = exact[found] @ q
                best = np.lexsort((ids[found], -score))[:k]
                out.append((np.full(len(best), query_id), ids[found][best], score[best]))
        return pa.table([np.concatenate(x) for x in zip(*out)], ["query_id", "vec_id", "score"])

    keys = ("list", "block", "chunk")
    found = base.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest rows of every row whose id is divisible by 20."""
    return nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
