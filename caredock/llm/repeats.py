"""Removal of long byte strings that occur more than once, by run-length indexes.

Every byte covered by a string of ``length`` bytes that also starts elsewhere,
in any document or its own, is removed. Three steps keep this linear:

1. Each window of ``length`` bytes is named by its anchor, the 32-byte string
   in it with the smallest hash, so equal windows have equal anchors.
   Neighbouring windows with one anchor form a piece. Anchors seen once can't
   hold a repeat; pieces seen twice are repeats as a whole.
2. What is left are pieces that share an anchor but differ, at the edges of
   repeated passages. They are dealt out by anchor, and each task builds a
   run-compressed Burrows-Wheeler transform of its pieces with suffix samples
   at both ends of each run. Matching statistics only change their partner
   where a run ends, so extending the match between the two samples at each run
   border yields every repeated string that can't be extended to the left, and
   together these cover all repeats.
3. An anchor with more than ``index_pieces`` different pieces, such as the edge
   of a passage that a third of all documents hold, would overload one index.
   Its windows are counted by digest instead, which combines before shuffling.

Defined cases: a null text is empty. Texts shorter than ``length`` stay whole.
Repeated rows repeat each other and go. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caredock.llm.bytes import span_hashes, text_slices
from caredock.llm.tables import read_table, stored

ANCHOR = 32
GROUP = 16  # windows compared together where an anchor has too many pieces
INDEX_BYTES = 1 << 20  # of pieces in one index


def pieces_of(data: np.ndarray, offsets: np.ndarray, length: int):
    """Text, first and last window start (within the text), anchor hash and content hash of every piece."""
    n = len(data) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 5
    at = np.arange(len(data) - ANCHOR + 1)
    anchor = span_hashes(data, at, at + ANCHOR)
    low = np.uint64(0xFFFFFFFF)
    best = (anchor & ~low) | at.astype(np.uint64)  # ties go to the leftmost
    span, wide = 1, length - ANCHOR + 1
    while span < wide:
        step = min(span, wide - span)
        best = np.minimum(best[:-step], best[step:])
        span += step
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = np.flatnonzero(owner[:n] == owner[length - 1 :])
    chosen, text = (best[inside] & low).astype(np.int64), owner[inside]
    cut = np.flatnonzero((np.diff(chosen, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    first, last = inside[cut], inside[np.append(cut[1:], len(inside))[: len(cut)] - 1]
    content = span_hashes(data, first, last + length)
    base = offsets[text[cut]]
    return text[cut], first - base, last - base, anchor[chosen[cut]].view(np.int64), content.view(np.int64)


def suffix_order(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Suffix array of pieces laid end to end; ``ends`` holds the end of each position's piece. Sorts by doubling."""
    n = len(data)
    at = np.arange(n)
    key = np.zeros(n, np.int64)
    for k in range(7):
        inside = at + k < ends
        key = (key << 9) | np.where(inside, data[np.minimum(at + k, n - 1)].astype(np.int64) + 1, 0)
    rank, active, known = np.zeros(n, np.int64), at, 7
    while len(active):
        order = np.argsort(key, kind="stable")
        key, active = key[order], active[order]
        old, place = rank[active], np.arange(len(active))
        new_group = np.diff(key, prepend=-1) != 0
        old_group = np.diff(old, prepend=-1) != 0
        start = np.maximum.accumulate(np.where(new_group, place, 0))
        rank[active] = old + start - np.maximum.accumulate(np.where(old_group, place, 0))
        alone = new_group & np.append(new_group[1:], True)
        active = np.sort(active[~alone])
        active = active[active + known < ends[active]] if known >= int((ends - at).max()) else active
        after = active + known
        inside = after < ends[active]
        if not inside.any():
            break
        key = rank[active] * (n + 1) + np.where(inside, rank[np.minimum(after, n - 1)] + 1, 0)
        known *= 2
    return np.argsort(rank, kind="stable")


def repeated_spans(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of repeated strings of ``length`` bytes or more that together cover all repeats in the pieces."""
    sizes = np.diff(offsets)
    begins, ends = np.repeat(offsets[:-1], sizes), np.repeat(offsets[1:], sizes)
    order = suffix_order(data, ends)
    before = np.where(order > begins[order], data[order - 1].astype(np.int64), -1 - order)
    border = np.flatnonzero(before[1:] != before[:-1]) + 1
    # the index: one letter per run, and the suffixes at the end of one run and the start of the next
    one, two = order[border - 1], order[border]
    room = np.minimum(ends[one] - one, ends[two] - two)
    fits = room >= length
    one, two, room = one[fits], two[fits], room[fits]
    match, alive, k = np.zeros(len(one), np.int64), np.arange(len(one)), 0
    while len(alive):
        alive = alive[data[one[alive] + k] == data[two[alive] + k]]
        k += 1
        match[alive] = k
        alive = alive[room[alive] > k]
    long = match >= length
    return np.concatenate([one[long], two[long]]), np.concatenate([one[long], two[long]]) + np.tile(match[long], 2)


def _keyed(docs: DataFrame) -> DataFrame:
    """``_key`` stands for a document's id and text."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("_key"))


def window_groups(text: bytes, anchor: int, length: int) -> list[tuple[int, int, bytes]]:
    """Windows by sixteens: first and last start, and the string that all sixteen would share.

    Groups are counted from the anchor, so equal windows of different pieces fall in equal groups.
    """
    data = np.frombuffer(text, np.uint8)
    at = np.arange(len(data) - ANCHOR + 1)
    middle = int(np.argmax(span_hashes(data, at, at + ANCHOR).view(np.int64) == anchor))
    out, last = [], len(text) - length
    for group in range((middle - last) // GROUP, middle // GROUP + 1):
        latest = middle - group * GROUP
        low, high = max(0, latest - GROUP + 1), min(last, latest)
        if low <= high:
            out.append((low, high, text[latest : latest - GROUP + 1 + length]))
    return out


def _digest(*parts: bytes) -> bytes:
    return hashlib.blake2b(b"".join(parts), digest_size=16).digest()


def repeats_by_digest(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated ranges of pieces too many for one index, by counts of digests.

    Groups of sixteen windows are compared first. A group whose shared string is
    unique holds no repeat, and one whose whole text is repeated is a repeat;
    only the rest, one group at each passage edge, is compared window by window.
    """

    def to_groups(batches):
        for b in batches:
            rows = []
            for key, anchor, first, text, n in zip(*(b.column(c).to_pylist() for c in ("_key", "anchor", "first", "bytes", "n"))):
                for low, high, core in window_groups(text, anchor, length):
                    part = text[low : high + length]
                    rows.append((key, first + low, first + high + length, n, _digest(core), _digest(core, b"|", part), part))
            if rows:
                columns = [pa.array(c) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays(columns, ["_key", "start", "end", "n", "core", "whole", "part"])

    def to_windows(batches):
        for b in batches:
            for key, start, part, n in zip(*(b.column(c).to_pylist() for c in ("_key", "start", "part", "n"))):
                digests = [_digest(part[i : i + length]) for i in range(len(part) - length + 1)]
                at = start + np.arange(len(digests))
                columns = [np.full(len(at), key), at, digests, np.full(len(at), n)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["_key", "start", "digest", "n"])

    groups = stored(
        pieces.mapInArrow(to_groups, "_key long, start long, end long, n long, core binary, whole binary, part binary"), "window-groups"
    )
    texts = stored(
        groups.groupBy("core", "whole").agg(F.sum("n").alias("n"), F.min(F.struct("_key", "start", "part")).alias("one")), "group-texts"
    )
    repeated = groups.join(texts.where("n > 1").select("core", "whole"), ["core", "whole"], "left_semi").select("_key", "start", "end")
    differing = texts.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1").select("core")
    windows = (
        texts.join(differing, "core", "left_semi").select("n", "one.*").mapInArrow(to_windows, "_key long, start long, digest binary, n long")
    )
    twice = windows.groupBy("digest").agg(F.sum("n").alias("n")).where("n > 1").select("digest")
    single = windows.join(twice, "digest", "left_semi").select("_key", "start", (F.col("start") + length).alias("end"))
    return repeated.union(single)


def repeated_ranges(keyed: DataFrame, length: int, index_pieces: int) -> DataFrame:
    """``_key, start, end``: byte ranges to remove."""

    def cut(batches):
        for rows, data, offsets in text_slices(batches):
            text, first, last, anchor, content = pieces_of(data, offsets, length)
            key = rows.column("_key").to_numpy()[text]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (key, first, last, anchor, content)], ["_key", "first", "last", "anchor", "content"]
            )

    pieces = keyed.select("_key", "text").mapInArrow(cut, "_key long, first long, last long, anchor long, content long")
    often = pieces.groupBy("anchor").count().where("count > 1").select("anchor")
    shared = stored(pieces.join(often, "anchor"), "shared-pieces")
    contents = stored(
        shared.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(F.struct("_key", "first", "last")).alias("one")), "contents"
    )
    whole = shared.join(contents.where("n > 1").select("anchor", "content"), ["anchor", "content"], "left_semi").select(
        "_key", F.col("first").alias("start"), (F.col("last") + length).alias("end")
    )
    mixed = contents.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    edges = contents.join(mixed, "anchor").select("anchor", "kinds", "n", "one.*")
    wanted = edges.groupBy("_key").agg(F.collect_list(F.struct("anchor", "kinds", "n", "first", "last")).alias("pieces"))

    def fetch(batches):
        for rows, data, offsets in text_slices(batches):
            out = []
            for key, start, pieces in zip(rows.column("_key").to_pylist(), offsets, rows.column("pieces").to_pylist()):
                for p in pieces:
                    out.append({"_key": key, **p, "bytes": data[start + p["first"] : start + p["last"] + length].tobytes()})
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=edge_type)

    names = ("_key", "anchor", "kinds", "n", "first", "last")
    edge_type = pa.schema([(c, pa.int64()) for c in names] + [("bytes", pa.binary())])
    texts = keyed.select("_key", "text")
    edge_texts = stored(
        texts.join(wanted.hint("merge"), "_key").mapInArrow(fetch, ", ".join(f"{c} long" for c in names) + ", bytes binary"), "edge-pieces"
    )

    def index(rows: pa.Table) -> pa.Table:
        texts = rows["bytes"].to_pylist()
        offsets = np.cumsum([0] + [len(t) for t in texts])
        start, end = repeated_spans(np.frombuffer(b"".join(texts), np.uint8), offsets, length)
        piece = np.searchsorted(offsets, start, "right") - 1
        shift = rows["first"].to_numpy()[piece] - offsets[piece]
        return pa.table([rows["_key"].to_numpy()[piece], start + shift, end + shift], ["_key", "start", "end"])

    few = edge_texts.where(F.col("kinds") <= index_pieces)
    total = few.agg(F.coalesce(F.sum(F.length("bytes")), F.lit(0))).first()[0]
    bucket = F.pmod(F.xxhash64("anchor"), F.lit(total // INDEX_BYTES + 1))
    indexed = few.groupBy(bucket.alias("bucket")).applyInArrow(index, "_key long, start long, end long")

    many = edge_texts.where(F.col("kinds") > index_pieces)
    return whole.union(indexed).union(repeats_by_digest(many, length))


def remove_repeats(docs: DataFrame, length: int = 200, index_pieces: int = 2000) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` with the remaining bytes of every document."""
    keyed = _keyed(docs)
    ranges = repeated_ranges(keyed, length, index_pieces).groupBy("_key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("ranges")
    )

    def remove(batches):
        for rows, data, offsets in text_slices(batches):
            lists = rows.column("ranges")
            counts = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])
            flat = lists.flatten()
            starts, ends = flat.field(0).to_numpy(), flat.field(1).to_numpy()
            out = []
            for k in range(rows.num_rows):
                text, a, b = data[offsets[k] : offsets[k + 1]], counts[k], counts[k + 1]
                depth = np.zeros(len(text) + 1, np.int64)
                np.add.at(depth, starts[a:b], 1)
                np.add.at(depth, ends[a:b], -1)
                gone = np.cumsum(depth[:-1]) > 0
                runs = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
                out.append((len(text), int(gone.sum()), runs, text[~gone].tobytes()))
            columns = [pa.array(list(c), t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = keyed.join(ranges.hint("merge"), "_key", "left").select("doc_id", "text", "ranges")
    return joined.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeats_job(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without byte strings of 200 or more that occur twice."""
    cleaned = remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
