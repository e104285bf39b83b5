"""Near-duplicate groups by MinHash bands and sequential Bayesian verification.

A document is the set of its word shingles. Documents with equal sets are one
class. Signatures of the classes are cut into bands; classes that agree in a
band are candidates. Candidates meet in groups: every band value names the
lowest family among its members, and all of them go to that family's group, so
each candidate pair shares a group while no pair is ever written out. Inside a
group signatures are compared batch by batch, a pair is dropped once the
posterior chance that it's similar enough falls below ``MISS``, and survivors
are verified on their full sets. Only links between different components are
looked for, which leaves a large family of copies with few comparisons.

Groups above ``GROUP_BYTES`` of text are cut into blocks that meet two by two,
so no task holds an unbounded group.

Defined cases: null and wordless texts have no shingles, link with nothing and
stay. A text with fewer words than a shingle is one shingle. Rows that share an
id count as one document. An empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caredock.llm.bytes import mixed, span_hashes, text_slices, word_spans
from caredock.llm.tables import read_table, stored

BANDS, ROWS = 40, 6  # a pair of similarity 0.8 misses all bands with chance 5e-6
BATCH = 40  # signature values compared at a time
MISS = 1e-6
GROUP_BYTES = 8 << 20

_RNG = np.random.default_rng(11)
_FACTORS = (_RNG.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_SHIFTS = _RNG.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)[:, None]
_MIX = _RNG.integers(1, 1 << 63, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles of ``size`` words, A-Z lowered."""
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    starts, ends = word_spans(data, offsets)
    word = span_hashes(data, starts, ends)
    place = np.searchsorted(starts, offsets)
    sets = []
    for a, b in zip(place[:-1], place[1:]):
        w, n = word[a:b], min(size, b - a)
        value = np.full(max(0, b - a - n + 1) if n else 0, n, np.uint64)
        for k in range(n):
            value = mixed(value + w[k : len(w) - n + k + 1])
        sets.append(np.unique(value))
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of the hash functions over the set."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    parts = [(_FACTORS * low[a : a + 4096] + _SHIFTS).min(axis=1) for a in range(0, len(low), 4096)]
    return np.minimum.reduce(parts)


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, set size, two checksums that identify the set, and the band values."""

    def apply(batches):
        for rows, data, offsets in text_slices(batches):
            sets = shingle_sets(data, offsets, words)
            sums = [(int(s.sum(dtype=np.uint64)), int(mixed(s).sum(dtype=np.uint64))) for s in sets]
            bands = [
                mixed((signature(s).reshape(BANDS, ROWS) * _MIX).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).astype(np.int64)
                if len(s)
                else np.zeros(0, np.int64)
                for s in sets
            ]
            ends = np.cumsum([0] + [len(b) for b in bands]).astype(np.int32)
            columns = [
                rows.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                *[pa.array(np.array([x[k] for x in sums], np.uint64).astype(np.int64)) for k in (0, 1)],
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(bands))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "sum1", "sum2", "bands"])

    return docs.select("doc_id", "text").mapInArrow(apply, "doc_id long, n long, sum1 long, sum2 long, bands array<long>")


def _least_matches(percent: int) -> dict[int, int]:
    """Matches among the first n values below which similarity ``percent`` is too unlikely, for each batch end."""
    t, out = percent / 100, {}
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        tail = 0.0
        for m in range(n + 2):  # posterior with a flat prior: P(similarity >= t) = P(Binomial(n + 1, t) <= m)
            tail += math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
            if tail >= MISS:
                break
        out[n] = m
    return out


def link_group(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The component of each set, named by its smallest id, from verified links inside the group.

    A set's links to all others are found at once. Sets in the largest component
    needn't be looked up: each link that could join two components has an end
    outside it.
    """
    least = _least_matches(percent)
    signatures = np.stack([signature(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    offsets = np.cumsum(sizes) - sizes
    shingle = np.unique(np.concatenate(sets), return_inverse=True)[1]
    label, done = np.arange(len(ids)), np.zeros(len(ids), bool)
    mark = np.zeros(int(shingle.max()) + 1, np.int64)
    while True:
        largest = np.bincount(label).argmax()
        todo = np.flatnonzero(~done & (label != largest))
        if not len(todo):
            break
        for u in todo[: max(1, len(todo) // 8)]:
            done[u] = True
            others = np.flatnonzero((label != label[u]) & (100 * np.minimum(sizes, sizes[u]) >= percent * np.maximum(sizes, sizes[u])))
            same = np.zeros(len(others), np.int64)
            for end, matches in least.items():
                part = slice(end - BATCH, end)
                same += (signatures[others, part] == signatures[u, part]).sum(axis=1)
                others, same = others[same >= matches], same[same >= matches]
            own = shingle[offsets[u] : offsets[u] + sizes[u]]
            mark[own] = 1
            for v in others:
                common = mark[shingle[offsets[v] : offsets[v] + sizes[v]]].sum()
                if label[v] != label[u] and 100 * common >= percent * (sizes[u] + sizes[v] - common):
                    label[label == label[v]] = label[u]
            mark[own] = 0
    least_id = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least_id, label, ids)
    return least_id[label]


def candidate_groups(classes: DataFrame) -> DataFrame:
    """``id, family``: the groups each class goes to; every two classes that share a band value share a group."""
    bands = classes.select("id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("id").alias("lowest"), F.max("id").alias("highest")).where("lowest < highest")
    members = stored(bands.join(shared.select("band", "lowest"), "band"), "band-members")
    # a family is led by the class it shares most bands with, when these are too many for chance
    parents = (
        members.where("id > lowest").groupBy("id", "lowest").count().where("count >= 3")
        .groupBy("id").agg(F.max(F.struct("count", -F.col("lowest"))).alias("p"))
        .select("id", (-F.col("p.col2")).alias("family"))
    )
    for _ in range(3):
        up = parents.select(F.col("id").alias("family"), F.col("family").alias("above"))
        parents = stored(parents.join(up, "family", "left").select("id", F.coalesce("above", "family").alias("family")), "families")
    placed = members.join(parents, "id", "left").select("band", "id", F.coalesce("family", "id").alias("family"))
    lowest = placed.groupBy("band").agg(F.min("family").alias("family"))
    return placed.select("band", "id").join(lowest, "band").select("id", "family").distinct()


def verified_links(docs: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """``id, root`` links found inside the groups, on the full sets of the documents' whole texts."""
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(groups.hint("merge"), "id")  # grows with the corpus
    sizes = groups.join(docs.select(F.col("doc_id").alias("id"), F.length("text").alias("size")), "id").groupBy("family").agg(
        F.ceil(F.sum("size") * 2 / GROUP_BYTES).cast("int").alias("blocks"), F.count("*").alias("n")
    )
    meetings = F.when(F.col("blocks") <= 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.transform(
            F.sequence(F.lit(0), F.col("blocks") - 1),
            lambda other: F.least(other, F.col("block")).cast("long") * F.col("blocks") + F.greatest(other, F.col("block")),
        )
    )
    dealt = (
        texts.join(sizes.where("n > 1"), "family")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.greatest("blocks", F.lit(1))).cast("int"))
        .select("family", "id", "text", F.explode(meetings).alias("meeting"))
    )

    def link(rows: pa.Table) -> pa.Table:
        ids, sets = rows["id"].to_numpy(), []
        for _, data, offsets in text_slices(rows.to_batches()):
            sets += shingle_sets(data, offsets, words)
        root = link_group(ids, sets, percent)
        linked = root != ids
        return pa.table([ids[linked], root[linked]], ["id", "root"])

    return dealt.groupBy("family", "meeting").applyInArrow(link, "id long, root long")


def components(links: DataFrame) -> DataFrame:
    """``id, component`` of every linked id: its smallest reachable id, by repeated minimum and pointer jumping."""
    edges = stored(links.union(links.select("root", "id")).distinct(), "links")
    labels = stored(edges.groupBy("id").agg(F.least("id", F.min("root")).alias("component")), "components")
    while True:
        there = labels.select(F.col("id").alias("root"), F.col("component").alias("theirs"))
        best = edges.join(there, "root").groupBy("id").agg(F.min("theirs").alias("theirs"))
        lower = labels.join(best, "id").select("id", "component", F.least("component", "theirs").alias("next"))
        jump = labels.select(F.col("id").alias("next"), F.col("component").alias("beyond"))
        moved = stored(
            lower.join(jump, "next", "left").select("id", F.least("next", "beyond").alias("new"), F.col("component").alias("old")), "components"
        )
        labels = moved.select("id", F.col("new").alias("component"))
        if moved.where("new < old").isEmpty():
            return labels


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document."""
    sketches = stored(sketch(docs, words), "sketches")
    key = ["n", "sum1", "sum2"]
    smallest = sketches.where("n > 0").groupBy(*key).agg(F.min("doc_id").alias("id"))
    classed = sketches.where("n > 0").join(smallest, key)
    classes = stored(classed.where("doc_id = id").select("id", "bands").dropDuplicates(["id"]), "classes")
    groups = stored(candidate_groups(classes), "groups")
    linked = components(verified_links(docs, groups, words, percent))
    named = sketches.join(smallest, key, "left").join(linked, "id", "left")
    component = F.coalesce("component", "id", "doc_id")
    return named.select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that repeat another, columns unchanged."""
    dropped = stored(near_duplicates(docs, words, percent).where(~F.col("kept")).select("doc_id").distinct(), "repeats")
    return docs.join(dropped.hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of 2-word shingles are at least 80% alike, directly or through others."""
    return near_duplicates(read_table(spark, root, "documents").select("doc_id", "text"), words=2)
