"""Language identification with a byte convolutional network.

The network embeds bytes, slides filters of several widths over fixed-length
windows, keeps each filter's maximum and ends in a softmax. It is trained in
numpy on windows of a bounded sample of labelled documents, and then applied to
every window of every text; a document's score is the mean over its windows.

Defined cases: a null text, or one without any letter, is ``und`` with score 0.
Null labels aren't learned. Without labelled rows every document is ``und``.
Repeated rows get the same answer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caredock.llm.bytes import text_slices
from caredock.llm.tables import held_out, read_table

WINDOW = 128  # bytes
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """Embedding (256, d), one (width * d, filters) matrix per width, and the output layer."""

    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    def _widths(self) -> list[int]:
        return [len(w) // self.embedding.shape[1] for w in self.filters]

    def pooled(self, windows: np.ndarray, keep: bool = False):
        """The largest response of each filter in each window, and where it was if ``keep``."""
        x = self.embedding[windows]
        n, length, d = x.shape
        values, places = [], []
        for width, w in zip(self._widths(), self.filters):
            spread = np.lib.stride_tricks.sliding_window_view(x.reshape(n, length * d), width * d, axis=1)[:, ::d]
            response = np.ascontiguousarray(spread).reshape(-1, width * d) @ w
            response = response.reshape(n, length - width + 1, -1)
            values.append(response.max(axis=1))
            if keep:
                places.append(response.argmax(axis=1))
        return np.concatenate(values, axis=1), places

    def predict(self, windows: np.ndarray) -> np.ndarray:
        return _softmax(self.pooled(windows)[0] @ self.output + self.bias)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def to_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into windows, zeros after a text's end; also the text of each window."""
    counts = -(-np.diff(offsets) // WINDOW)
    owner = np.repeat(np.arange(len(counts)), counts)
    start = offsets[owner] + WINDOW * (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts))
    index = start[:, None] + np.arange(WINDOW)
    inside = index < offsets[owner + 1][:, None]
    return np.where(inside, data[np.where(inside, index, 0)], 0) if len(owner) else np.zeros((0, WINDOW), np.uint8), owner


def train(
    texts: list[bytes],
    labels: list[str],
    widths: tuple[int, ...] = (2, 3, 4),
    filters: int = 8,
    dimension: int = 6,
    epochs: int = 15,
    seed: int = 0,
) -> ByteNetwork:
    """Fit by Adam on cross-entropy. The gradient of a pooled filter reaches only its best window position."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    y = np.searchsorted(languages, labels)
    offsets = np.cumsum([0] + [len(t) for t in texts])
    x, owner = to_windows(np.frombuffer(b"".join(texts), np.uint8), offsets)
    y = y[owner]
    small = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    net = ByteNetwork(
        languages,
        small(256, dimension),
        [small(w * dimension, filters) for w in widths],
        small(filters * len(widths), len(languages)),
        np.zeros(len(languages), np.float32),
    )
    params = [net.embedding, *net.filters, net.output, net.bias]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for rows in np.array_split(order, max(1, len(order) // 64)):
            pooled, places = net.pooled(x[rows], keep=True)
            error = _softmax(pooled @ net.output + net.bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            back = error @ net.output.T
            gradients = [np.zeros_like(net.embedding)]
            for k, (width, w) in enumerate(zip(widths, net.filters)):
                part = back[:, k * filters : (k + 1) * filters]
                at = places[k][:, :, None] + np.arange(width)
                letters = x[rows][np.arange(len(rows))[:, None, None], at]
                patches = net.embedding[letters].reshape(len(rows), filters, -1)
                gradients.append(np.einsum("nf,nfp->pf", part, patches))
                to_letters = (part[:, :, None] * w.T[None]).reshape(len(rows), filters, width, dimension)
                np.add.at(gradients[0], letters, to_letters)
            gradients += [pooled.T @ error, error.sum(axis=0)]
            step += 1
            for p, g, m, v in zip(params, gradients, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-7)
    return net


def labelled_windows(docs: DataFrame, per_language: int, windows: int = 4) -> tuple[list[bytes], list[str]]:
    """Text windows spread over whole texts, from about ``per_language`` documents of each language, chosen by hash."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    shares = {r["lang"]: per_language / r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not shares:
        return [], []
    share = F.create_map(*[F.lit(v) for item in shares.items() for v in item])[F.col("lang")]
    sample = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000)
    piece = F.transform(
        F.sequence(F.lit(0), F.lit(windows - 1)),
        lambda i: F.substring("text", (F.floor(i * F.length("text") / windows) + 1).cast("int"), F.lit(WINDOW)),
    )
    rows = sorted((r["lang"], x.encode()[:WINDOW]) for r in sample.select("lang", piece.alias("x")).collect() for x in r["x"] if x)
    return [x for _, x in rows], [lang for lang, _ in rows]


def predict_languages(docs: DataFrame, net: ByteNetwork | None) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document from all windows of its text."""
    known = docs.select("doc_id", F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"))
    schema = "doc_id long, lang_pred string, score double"

    def apply(batches):
        for rows, data, offsets in text_slices(batches, limit=1 << 18):
            x, owner = to_windows(data, offsets)
            total = np.zeros((rows.num_rows, len(net.languages) if net else 1))
            if net and len(x):
                p = net.predict(x)
                for k in range(p.shape[1]):
                    total[:, k] = np.bincount(owner, p[:, k], rows.num_rows)
            n = np.bincount(owner, minlength=rows.num_rows)
            best = total.argmax(axis=1)
            names = [net.languages[b] if net and k else UNKNOWN for b, k in zip(best, n)]
            score = np.clip(total.max(axis=1) / np.maximum(n, 1), 0, 1)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return known.mapInArrow(apply, schema)


def language_id_job(spark: SparkSession, root: str, per_language: int = 500) -> DataFrame:
    """Language of every document, learned from about ``per_language`` labelled documents each, held-out ones excluded."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    texts, labels = labelled_windows(docs.where(~held_out(F.col("doc_id"))), per_language)
    net = train(texts, labels) if texts else None
    return predict_languages(docs, net).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
