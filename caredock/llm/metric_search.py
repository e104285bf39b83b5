"""Exact search for the largest inner products through M-trees.

One more component, sqrt(M^2 - |x|^2) with M the largest norm, puts all rows on a
sphere around the origin, where the largest inner product with a query is the
smallest Euclidean distance to it. Rows are dealt to trees by their nearest
centre. A tree is built of pages: each entry of an inner page keeps its routing
vector, the covering radius of all rows below it and its distance to the page's
own routing vector; leaves keep that distance for every row. A query visits
pages nearest first. By the triangle inequality the stored distances rule out
entries and rows before anything is computed for them, and the search ends when
no page left can hold a better row.

Every query first searches the tree that holds its own row. Its k-th score then
tells which other trees can hold better rows, and it is sent to those only.
A task holds one tree of bounded size and streams queries past it, so neither
the rows nor the queries are ever together in one place. The driver holds one
centre per ``tree_rows`` rows.

Defined cases: vectors that are null or empty, of another length than most, or
hold null or non-finite components take no part, nor do those whose squared
length reaches 2^53, beyond which products aren't exact. Zero vectors take part. Ties go to the smaller
id. A repeated row is a candidate each time, and asked once; rows with the
query's own id are never its candidates. With fewer than k candidates a query
gets all. An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caredock.llm.tables import read_table, stored

EXACT = float(1 << 53)  # integers below this are exact as doubles
SLACK = 1e-6  # bounds are loosened by this, as distances are rounded
TOGETHER = 512  # queries that search a tree at the same time
RESULT = "query_id long, vec_id long, score long"


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, vector`` with every component x as floor(scale * x), of the rows that can take part."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    square = F.aggregate("whole", F.lit(0.0), lambda a, x: a + x * x)
    sized = (
        vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & ~F.coalesce(odd, F.lit(True)))
        .select("vec_id", whole.alias("whole"), F.size("embedding").alias("d"))
        .where(square < EXACT)
    )
    usual = sized.groupBy("d").count().orderBy(F.desc("count"), "d").limit(1).select("d")
    return sized.where(F.col("d") == usual.scalar()).select("vec_id", F.col("whole").cast("array<int>").alias("vector"))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(axis=1)[:, None] - 2 * a @ b.T + (b**2).sum(axis=1), 0))


@dataclass
class Page:
    """Entries below one routing vector, each with its distance to that vector."""

    to_parent: np.ndarray
    ids: np.ndarray | None = None  # of a leaf: its rows, side by side
    rows: np.ndarray | None = None
    routing: np.ndarray | None = None  # of an inner page: vectors, covering radii and pages
    radius: np.ndarray | None = None
    below: list[Page] | None = None


def build(points: np.ndarray, ids: np.ndarray, page_rows: int = 1024, fan: int = 16) -> tuple[np.ndarray, Page]:
    """The M-tree over ``points``: its routing vector and root page."""
    rng = np.random.default_rng(0)

    def page(rows: np.ndarray, parent: np.ndarray) -> Page:
        if len(rows) <= page_rows:
            return Page(_distances(points[rows], parent[None])[:, 0], ids[rows], points[rows, :-1].copy())
        parts = min(fan, -(-2 * len(rows) // page_rows))
        routing = points[rng.choice(rows, parts, replace=False)]
        nearest = _distances(points[rows], routing).argmin(axis=1)
        groups = [rows[nearest == k] for k in range(parts)]
        if max(map(len, groups)) > 0.9 * len(rows):  # mostly equal vectors: deal them out evenly
            groups = np.array_split(rows, parts)
            routing = points[[g[0] for g in groups]]
        kept = [k for k, g in enumerate(groups) if len(g)]
        routing, groups = routing[kept], [groups[k] for k in kept]
        radius = np.array([_distances(points[g], r[None]).max() for g, r in zip(groups, routing)])
        below = [page(g, r) for g, r in zip(groups, routing)]
        return Page(_distances(routing, parent[None])[:, 0], routing=routing, radius=radius, below=below)

    return points[0], page(np.arange(len(points)), points[0])


def search(
    tree: tuple[np.ndarray, Page], queries: np.ndarray, query_ids: np.ndarray, longest: float, k: int, floors: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the ids and scores of the best ``k`` rows that reach its floor, best first.

    Each query takes its pages nearest first; queries that have come to the same leaf are scored there together.
    """
    square = (queries**2).sum(axis=1) + longest
    asked = np.column_stack([queries, np.zeros(len(queries))])
    floors = floors.astype(float).copy()

    def reach(q) -> np.ndarray:
        away = np.sqrt(np.maximum(square[q] - 2 * np.maximum(floors[q], -longest - square[q]), 0))
        return away * (1 + SLACK) + SLACK

    limits = reach(np.arange(len(queries)))
    found = [(np.zeros(0, np.int64), np.zeros(0))] * len(queries)
    waiting = [[(0.0, 0, tree[1], d)] for d in _distances(asked, tree[0][None])[:, 0]]
    active = range(len(queries))
    count = 1
    while active:
        leaves: dict[int, tuple[Page, list[int], list[float]]] = {}
        for q in active:
            heap, limit = waiting[q], limits[q]
            while heap and heap[0][0] <= limit:
                _, _, page, to_query = heapq.heappop(heap)
                if not page.below:
                    _, members, away = leaves.setdefault(id(page), (page, [], []))
                    members.append(q)
                    away.append(to_query)
                    break
                near = np.flatnonzero(np.abs(page.to_parent - to_query) - page.radius <= limit)
                far = np.sqrt(((page.routing[near] - asked[q]) ** 2).sum(axis=1))
                bounds = np.maximum(far - page.radius[near], 0)
                for i, bound, d in zip(near.tolist(), bounds.tolist(), far.tolist()):
                    if bound <= limit:
                        heapq.heappush(heap, (bound, count, page.below[i], d))
                        count += 1
        for page, members, away in leaves.values():
            _score(page, np.array(members), np.array(away), queries, query_ids, k, floors, limits, found)
            limits[members] = reach(np.array(members))
        active = [q for _, members, _ in leaves.values() for q in members]
    return found


def _score(page, members, away, queries, query_ids, k, floors, limits, found) -> None:
    """Score a leaf's rows for the queries that have come to it, and keep each query's best."""
    near = (np.abs(page.to_parent[:, None] - away) <= limits[members]).any(axis=1)
    ids, rows = (page.ids, page.rows) if near.all() else (page.ids[near], page.rows[near])
    if not len(rows):
        return
    score = rows @ queries[members].T
    score[ids[:, None] == query_ids[members]] = -np.inf
    wanted = floors[members]
    if len(rows) > k and (fresh := np.isneginf(wanted)).any():
        wanted[fresh] = np.partition(score[:, fresh], -k, axis=0)[-k]
    which, row = np.nonzero(((score >= wanted) & np.isfinite(score)).T)
    for m in np.unique(which):
        mine, q = row[which == m], members[m]
        all_ids, all_scores = np.append(found[q][0], ids[mine]), np.append(found[q][1], score[mine, m])
        best = np.lexsort((all_ids, -all_scores))[:k]
        found[q] = all_ids[best], all_scores[best]
        if len(best) == k:
            floors[q] = all_scores[best[-1]]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)


def _on_sphere(x: np.ndarray, longest: float) -> np.ndarray:
    return np.column_stack([x, np.sqrt(np.maximum(longest - (x**2).sum(axis=1), 0))])


def _answers(dealt: DataFrame, asked: DataFrame, tasks: int, longest: float, k: int) -> DataFrame:
    """``query_id, vec_id, score``: each query's best rows in each tree that it is sent to.

    ``dealt`` has ``task, vec_id, vector``; ``asked`` also ``floor``, the score to reach. A task gets its tree's rows first, then its queries.
    """
    rows = dealt.select("task", F.lit(False).alias("asks"), "vec_id", "vector", F.lit(None).cast("double").alias("floor"))
    queries = asked.select("task", F.lit(True).alias("asks"), "vec_id", "vector", "floor")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held, tree = None, [], None
        for batch in batches:
            of, asks = batch.column("task").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(of) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(of)]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                if of[start] != task:
                    task, held, tree = of[start], [], None
                if not asks[start]:
                    held.append((part.column("vec_id").to_numpy(), _matrix(part.column("vector"))))
                    continue
                if not held and tree is None:
                    continue
                if tree is None:
                    ids = np.concatenate([i for i, _ in held])
                    points = _on_sphere(np.concatenate([x for _, x in held]), longest)
                    tree, held = build(points, ids), []
                floors = part.column("floor").fill_null(-np.inf).to_numpy(zero_copy_only=False)
                queries, query_ids = _matrix(part.column("vector")), part.column("vec_id").to_numpy()
                for at in range(0, len(queries), TOGETHER):
                    some = slice(at, at + TOGETHER)
                    found = search(tree, queries[some], query_ids[some], longest, k, floors[some])
                    near, score = (np.concatenate(x) for x in zip(*found))
                    owner = np.repeat(query_ids[some], [len(i) for i, _ in found])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(owner), pa.array(near), pa.array(score.astype(np.int64))], ["query_id", "vec_id", "score"]
                    )

    together = rows.unionByName(queries).repartitionById(tasks, F.col("task")).sortWithinPartitions("task", "asks", "vec_id")
    return together.mapInArrow(answer, RESULT)


def largest_products(
    rows: DataFrame, is_query: Column, k: int = 5, tree_rows: int = 8192, task_queries: int = 200_000
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the exact ``k`` largest inner products of each row where ``is_query`` holds.

    ``rows`` holds ``vec_id`` and ``vector``, integers of one length. Beyond ``task_queries`` queries a tree is
    searched by several tasks.
    """
    spark = rows.sparkSession
    rows = stored(rows, "integer-vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    count, longest = rows.agg(F.count("*"), F.max(square)).first()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(-(-count // tree_rows)).collect()
    centres = _on_sphere(np.array([r["vector"] for r in chosen], float), longest)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                away = _distances(_on_sphere(_matrix(b.column("vector")), longest), centres)
                near = away.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*b.columns, pa.array(near.astype(np.int32)), pa.array(away[np.arange(len(near)), near])],
                    [*b.schema.names, "centre", "away"],
                )

    placed = stored(rows.mapInArrow(deal, "vec_id long, vector array<int>, centre int, away double"), "dealt-vectors")
    sizes = {r["centre"]: -(-r["count"] // tree_rows) for r in placed.groupBy("centre").count().collect()}
    first = np.concatenate([[0], np.cumsum([sizes.get(c, 0) for c in range(len(centres))])])
    trees = int(first[-1])
    # A centre with many rows has several trees, numbered one after another.
    layout = spark.createDataFrame([(c, int(first[c]), n) for c, n in sizes.items()], "centre int, start int, trees int")
    dealt = placed.join(layout, "centre").withColumn("tree", F.col("start") + F.pmod(F.xxhash64("vec_id"), F.col("trees")).cast("int"))
    radius = {r["tree"]: r["r"] for r in dealt.groupBy("tree").agg(F.max("away").alias("r")).collect()}
    owner = np.repeat(np.arange(len(centres)), np.diff(first))
    reach = np.array([radius.get(t, -np.inf) for t in range(trees)])

    queries = dealt.where(is_query).dropDuplicates(["vec_id"])
    home = queries.select(F.col("tree").alias("task"), "vec_id", "vector", F.lit(None).cast("double").alias("floor"))
    at_home = stored(_answers(dealt.withColumn("task", F.col("tree")), home, trees, longest, k), "home-answers")
    floors = at_home.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") >= k, F.min("score")).cast("double").alias("floor")
    )

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                x = _matrix(b.column("vector"))
                floor = b.column("floor").fill_null(-np.inf).to_numpy(zero_copy_only=False)
                limit = np.sqrt(np.maximum((x**2).sum(axis=1) + longest - 2 * floor, 0)) * (1 + SLACK) + SLACK
                bound = _distances(np.column_stack([x, np.zeros(len(x))]), centres)[:, owner] - reach
                others = np.arange(trees) != b.column("tree").to_numpy()[:, None]
                to = [np.flatnonzero(t).astype(np.int32) for t in (bound <= limit[:, None]) & others]
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(to, pa.list_(pa.int32()))], [*b.schema.names, "trees"])

    known = queries.select("vec_id", "vector", "tree").join(floors, "vec_id", "left")
    sent = known.mapInArrow(send, "vec_id long, vector array<int>, tree int, floor double, trees array<int>")
    shares = -(-max(1, queries.count()) // task_queries)
    share = F.pmod(F.xxhash64("vec_id"), F.lit(shares)).cast("int")
    asked = sent.select("vec_id", "vector", "floor", share.alias("share"), F.explode("trees").alias("tree")).withColumn(
        "task", F.col("tree") * shares + F.col("share")
    )
    copies = dealt.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))).withColumn(
        "task", F.col("tree") * shares + F.col("share")
    )
    found = at_home.unionByName(_answers(copies, asked, trees * shares, longest, k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def largest_products_job(spark: SparkSession, root: str) -> DataFrame:
    """The five largest integer products of every row whose id is divisible by 50, over ``embeddings``."""
    return largest_products(quantised(read_table(spark, root, "embeddings")), F.col("vec_id") % 50 == 0)
