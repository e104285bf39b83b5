"""SentencePiece encoding and decoding: unigram Viterbi over a double-array trie.

A text becomes ids of vocabulary pieces, the sequence with the highest sum of
log scores. A space belongs to the piece that follows it (the vocabulary writes
it as U+2581), one space is put before the text, and characters without a piece
become byte pieces, so decoding gives back every text exactly.

The vocabulary is a SentencePiece model file that the caller names. Models of
kind BPE hold merge ranks instead of log probabilities; rank r then scores
-log(r + 2), the usual fall of frequencies by rank.

Pieces hold spaces only at their start, so a text splits before each run of
spaces; each distinct word of a slice is solved once, and all of them together,
one numpy step per offset and piece length.

Defined cases: a null text has null ids and decodes to null; an empty text has
no ids. A literal U+2581 becomes byte pieces, so it survives the round trip.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caredock.llm.bytes import span_hashes, text_slices
from caredock.llm.tables import read_table

SPACE = 32
MODEL_FILE = "piece_bpe_32k.model"


@dataclass
class Vocabulary:
    """Trie arrays (a child of state s by byte b is base[s] + b, if check there is s) and scores."""

    base: np.ndarray
    check: np.ndarray
    piece_at: np.ndarray  # piece that ends at a state, or -1
    scores: np.ndarray
    byte_ids: np.ndarray
    contents: list[bytes]  # of each id, for decoding
    inner_spaces: bool


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read the pieces of a SentencePiece model file on the driver; tasks get the arrays."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces, scores = [], []
    for i in range(model.vocab_size()):
        plain = not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))
        pieces.append(model.id_to_piece(i).replace("▁", " ").encode() if plain else b"")
        scores.append(model.get_score(i))
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    used = np.array([s for p, s in zip(pieces, scores) if p])
    ranks = bool(np.all(used == np.round(used)) and used.min() < -1000)
    return build_vocabulary(pieces, [-np.log(2 - s) if ranks else s for s in scores], byte_ids)


def build_vocabulary(pieces: list[bytes], scores: list[float], byte_ids: list[int]) -> Vocabulary:
    """Lay the pieces out in a double array.

    A state takes a base whose children's cells are all free: a lone child fills
    the first gap, several children are tried from shortly before the last cell in use.
    """
    children: list[dict[int, int]] = [{}]
    ends = {}
    for i, piece in enumerate(pieces):
        node = 0
        for b in piece:
            if b not in children[node]:
                children[node][b] = len(children)
                children.append({})
            node = children[node][b]
        if piece:
            ends[node] = i
    size = 8 * len(children) + 1024
    base, check, piece_at = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    taken = bytearray(size)
    taken[0], free, high, cell_of, queue = 1, 256, 512, {0: 0}, [0]
    for node in queue:
        letters = sorted(children[node])
        if not letters:
            continue
        while taken[free]:
            free += 1
        at = free if len(letters) == 1 else high - 256
        while any(taken[at - letters[0] + b] for b in letters):
            at += 1
        base[cell_of[node]] = at - letters[0]
        high = max(high, at - letters[0] + letters[-1])
        for b in letters:
            child, cell = children[node][b], at - letters[0] + b
            taken[cell], check[cell], cell_of[child] = 1, cell_of[node], cell
            piece_at[cell] = ends.get(child, -1)
            queue.append(child)
    contents = list(pieces)
    for b, i in enumerate(byte_ids):
        contents[i] = bytes([b])
    inner = any(b" " in p.lstrip(b" ") for p in pieces)
    return Vocabulary(base, check, piece_at, np.array(scores), np.array(byte_ids, np.int32), contents, inner)


def solve(v: Vocabulary, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best pieces of every word ``data[offsets[k]:offsets[k + 1]]``: all ids in order, and the number of each word."""
    n = len(data)
    lengths = np.diff(offsets)
    begin, end = np.repeat(offsets[:-1], lengths), np.repeat(offsets[1:], lengths)
    lead = (data & 0xC0) != 0x80
    width = np.select([data < 0x80, data < 0xE0, data < 0xF0], [1, 2, 3], 4)
    # all pieces that match at any character, found in step for every position
    place, state, depth = np.flatnonzero(lead), np.zeros(int(lead.sum()), np.int64), 0
    found, single = [], np.zeros(n, bool)
    while len(place):
        cell = v.base[state] + data[place + depth].astype(np.int64)
        hit = v.check[cell] == state
        place, state, depth = place[hit], cell[hit], depth + 1
        piece = v.piece_at[state]
        full = piece >= 0
        found.append((place[full], np.full(int(full.sum()), depth), piece[full]))
        single[place[full][width[place[full]] == depth]] = True
        more = place + depth < end[place]
        place, state = place[more], state[more]
    rest = np.flatnonzero(lead & ~single)
    found.append((rest, np.minimum(width[rest], end[rest] - rest), np.full(len(rest), -1)))
    start, size, piece = (np.concatenate(x) for x in zip(*found))
    floor = v.scores.min() - 10
    gain = np.where(piece >= 0, v.scores[piece], floor)
    # relax the matches of all words, offset by offset; those of one step end at different places
    step = (start - begin[start]) * 256 + size
    order = np.argsort(step, kind="stable")
    start, size, piece, gain, step = start[order], size[order], piece[order], gain[order], step[order]
    cuts = np.flatnonzero(np.diff(step, prepend=-1, append=-1)) if len(step) else np.zeros(1, np.int64)
    # a word's end shares its cell with the next word's start, so ends are kept at the last byte
    best, came, via = np.full(n, -np.inf), np.zeros(n, np.int64), np.zeros(n, np.int64)
    for a, b in zip(cuts[:-1], cuts[1:]):
        s = start[a:b]
        value = np.where(s == begin[s], 0.0, best[s - 1]) + gain[a:b]
        last = s + size[a:b] - 1
        up = value > best[last]
        last = last[up]
        best[last], came[last], via[last] = value[up], s[up], piece[a:b][up]
    chosen = np.zeros(n, bool)
    at = offsets[1:][lengths > 0] - 1
    while len(at):
        chosen[at] = True
        s = came[at]
        at = s[s > begin[s]] - 1
    last = np.flatnonzero(chosen)
    known = via[last] >= 0
    repeats = np.where(known, 1, last - came[last] + 1)
    source = np.repeat(came[last], repeats) + np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
    ids = np.where(np.repeat(known, repeats), np.repeat(via[last], repeats), v.byte_ids[data[source]])
    word = np.repeat(np.arange(len(lengths)), lengths)
    counts = np.bincount(word[last], repeats, len(lengths)).astype(np.int64)
    return ids.astype(np.int32), counts


def _gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs ``values[starts[k]:starts[k] + counts[k]]`` one after another."""
    shift = np.repeat(starts - (np.cumsum(counts) - counts), counts)
    return values[shift + np.arange(len(shift))]


def encode_texts(v: Vocabulary, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in order and the number of each text."""
    sizes = np.diff(offsets)
    full = sizes > 0
    heads = offsets[:-1][full]
    data = np.insert(data, heads, SPACE)
    offsets = np.cumsum(np.concatenate([[0], sizes + full]))
    heads = offsets[:-1][full]
    first = np.zeros(len(data), bool)
    if not v.inner_spaces:
        first[1:] = (data[1:] == SPACE) & (data[:-1] != SPACE)
    first[heads] = True
    starts = np.flatnonzero(first)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    _, one, word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    sizes = ends[one] - starts[one]
    ids, counts = solve(v, _gather(data, starts[one], sizes), np.cumsum(np.concatenate([[0], sizes])))
    at = np.cumsum(counts) - counts
    ids = _gather(ids, at[word], counts[word]) if len(word) else ids
    total = np.concatenate([[0], np.cumsum(counts[word])])
    return ids, np.diff(total[np.searchsorted(starts, offsets)])


def encode(docs: DataFrame, v: Vocabulary, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """Replace the text column by the ids of its pieces; other columns stay."""
    others = [c for c in docs.columns if c not in (text, ids)]
    schema = docs.select(*others, F.lit(None).cast("array<int>").alias(ids)).schema

    def apply(batches):
        for rows, data, offsets in text_slices(batches, text, 1 << 21):
            values, counts = encode_texts(v, data, offsets)
            ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(values), mask=rows.column(text).is_null())
            yield pa.RecordBatch.from_arrays([*[rows.column(c) for c in others], lists], [*others, ids])

    return docs.select(*others, text).mapInArrow(apply, schema)


def decode(encoded: DataFrame, v: Vocabulary, ids: str = "piece_ids", text: str = "text") -> DataFrame:
    """Add the text that the ids stand for."""
    others = [c for c in encoded.columns if c != text]
    schema = encoded.select(*others, F.lit(None).cast("string").alias(text)).schema
    sizes = np.array([len(c) for c in v.contents])
    joined = np.frombuffer(b"".join(v.contents), np.uint8)
    starts = np.cumsum(sizes) - sizes

    def apply(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                lists = rows.column(ids)
                values = lists.flatten().to_numpy()
                counts = lists.value_lengths().fill_null(0).to_numpy()
                letters = _gather(joined, starts[values], sizes[values]).tobytes()
                ends = np.concatenate([[0], np.cumsum(sizes[values])])[np.concatenate([[0], np.cumsum(counts)])]
                texts = [letters[a + 1 : b].decode() for a, b in zip(ends[:-1], ends[1:])]
                out = pa.array(texts, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays([*[rows.column(c) for c in others], out], [*others, text])

    return encoded.select(*others).mapInArrow(apply, schema)


def encode_pieces_job(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, and the digest of the text decoded from them.

    The model file defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    v = load_vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    decoded = decode(encode(read_table(spark, root, "documents").select("doc_id", "text"), v), v)
    return decoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), F.sha2("text", 256).alias("decoded_sha256"))
