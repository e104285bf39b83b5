"""Toxicity scores from weak supervision.

Many weak voters look at a text: words of an insult lexicon and byte patterns
that labelled documents show to be telling. A generative label model estimates
from the votes alone how accurate each voter is and which of them say the same
thing, and gives every sampled text a posterior label. A linear classifier over
the patterns is trained on these posteriors and scores every whole text.

Defined cases: a null or empty text has the score of a text without patterns.
Without labelled rows no pattern is known and every score is 0. Repeated rows
get the same score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caredock.llm.bytes import text_slices
from caredock.llm.tables import held_out, read_table, stored

# Common insults; each is one voter.
LEXICON = (
    "idiot", "moron", "stupid", "dumb", "loser", "trash", "scum", "clown", "pathetic", "worthless", "disgusting",
    "fool", "jerk", "bastard", "crap", "ugly", "vermin", "imbecile", "dimwit", "coward",
)

GRAMS = (5, 7)  # bytes of a pattern; the longer ones tell a word's start from its middle
TABLE_BITS = 20


# A-Z lowered; all other ASCII that isn't a letter becomes a space.
_PLAIN = np.array([ord(chr(b).lower()) if chr(b).isalpha() or b > 127 else 32 for b in range(128)] + list(range(128, 256)), np.uint64)


def _codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All patterns inside the texts as numbers, and the text of each."""
    low = _PLAIN[data]
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    codes, owners, code = [], [], np.zeros(len(low), np.uint64)
    for size in range(1, max(GRAMS) + 1):
        n = max(0, len(low) - size + 1)
        code = (code[:n] << np.uint64(8)) | low[size - 1 :]
        if size in GRAMS:
            inside = owner[:n] == owner[size - 1 :]
            codes.append(code[inside] | np.uint64(size << 56))
            owners.append(owner[:n][inside])
    return np.concatenate(codes), np.concatenate(owners)


@dataclass
class Patterns:
    """Sorted pattern codes with a hash table that rules most positions out at once."""

    codes: np.ndarray

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << TABLE_BITS, bool)
        self.maybe[self._cell(self.codes)] = True

    @staticmethod
    def _cell(codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)

    def find(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each (text, pattern) pair that occurs, once."""
        codes, owner = _codes(data, offsets)
        at = np.flatnonzero(self.maybe[self._cell(codes)])
        which = np.minimum(np.searchsorted(self.codes, codes[at]), len(self.codes) - 1)
        real = self.codes[which] == codes[at]
        pairs = np.unique(owner[at[real]] * len(self.codes) + which[real])
        return pairs // len(self.codes), pairs % len(self.codes)


def mine_patterns(sample: DataFrame, limit: int = 3000, least: int = 3) -> np.ndarray:
    """The patterns that most set toxic sampled texts apart, seen in ``least`` of them or more."""

    def count(batches):
        for rows, data, offsets in text_slices(batches):
            codes, owner = _codes(data, offsets)
            order = np.lexsort((owner, codes))
            pairs = np.stack([codes[order], owner[order].astype(np.uint64)], axis=1)
            pairs = pairs[np.append(True, (pairs[1:] != pairs[:-1]).any(axis=1))[: len(pairs)]]
            toxic = rows.column("toxic").to_numpy(zero_copy_only=False)[pairs[:, 1].astype(np.int64)] == 1
            found, index = np.unique(pairs[:, 0], return_inverse=True)
            pos = np.bincount(index, toxic, len(found)).astype(np.int64)
            neg = np.bincount(index, ~toxic, len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(pos), pa.array(neg)], ["code", "pos", "neg"])

    counts = sample.select("text", "toxic").mapInArrow(count, "code long, pos long, neg long")
    sums = counts.groupBy("code").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")).where(F.col("pos") >= least)
    score = F.col("pos") * F.log((F.col("pos") + 0.5) / (F.col("neg") + 0.5))
    top = sums.where("pos > 4 * neg").orderBy(score.desc(), "code").limit(limit).collect()
    return np.sort(np.array([r["code"] for r in top], np.uint64))


def label_model(votes: np.ndarray, silent: float = 0.02, rounds: int = 10) -> np.ndarray:
    """Posterior that each row is toxic, from a binary vote matrix alone.

    A voter either says toxic or abstains; abstaining tells nothing, as insults
    of one language are missing from texts in another. EM estimates how much
    oftener each voter speaks on toxic than on clean rows. Its evidence is
    divided by its correlation, inside the two classes, with the others that
    speak on the same row, so voters that repeat each other count once together. A row without votes is
    toxic with probability ``silent``.
    """
    votes = votes.astype(np.float64)
    posterior = np.where(votes.any(axis=1), 0.9, silent)
    for _ in range(rounds):
        yes, no = posterior.sum(), (1 - posterior).sum()
        hit = (posterior @ votes + 0.1) / (yes + 1)
        false = ((1 - posterior) @ votes + 0.1) / (no + 1)
        rest = votes - np.outer(posterior, hit) - np.outer(1 - posterior, false)
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-9
        correlation = np.clip((rest.T @ rest) / len(votes) / np.outer(spread, spread), 0, 1)
        correlation[correlation < 0.3] = 0  # chance alone makes many small ones
        np.fill_diagonal(correlation, 1)
        evidence = (votes * np.log(hit / false) / np.maximum(votes @ correlation, 1)).sum(axis=1)
        spoken = 1 / (1 + np.exp(-np.clip(evidence + np.log(yes / no), -30, 30)))
        posterior = np.where(votes.any(axis=1), spoken, silent)
    return posterior


def choose_voters(found: np.ndarray, toxic: np.ndarray, limit: int = 200, cover: int = 3) -> np.ndarray:
    """Patterns that together reach each labelled toxic text ``cover`` times where possible."""
    gain = found & toxic[:, None]
    clean = found[~toxic].sum(axis=0)
    need, chosen = np.full(len(toxic), cover), []
    for _ in range(min(limit, found.shape[1])):
        score = (gain & (need > 0)[:, None]).sum(axis=0) - 5 * clean
        score[chosen] = -1
        best = int(score.argmax())
        if score[best] < 2:
            break
        chosen.append(best)
        need -= gain[:, best]
    return np.array(chosen, np.int64)


def fit_linear(features: np.ndarray, target: np.ndarray, steps: int = 600, ridge: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Adam; weights of patterns stay non-negative."""
    x, n = features.astype(np.float32), len(features)
    w, b = np.zeros(x.shape[1] + 1, np.float32), 0
    m, v = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        error = 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30))) - target
        g = np.append(error @ x / n + ridge * w[:-1], error.mean()).astype(np.float32)
        m += 0.1 * (g - m)
        v += 0.01 * (g * g - v)
        w -= 0.05 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-7)
        w[:-1] = np.maximum(w[:-1], 0)
    return w[:-1].astype(np.float64), float(w[-1])


def train(docs: DataFrame, labels: DataFrame, per_class: int = 2500) -> tuple[Patterns, np.ndarray, float] | None:
    """Patterns, weights and bias from about ``per_class`` labelled texts of each class, chosen by hash."""
    rates = {r["toxic"]: per_class / r["count"] for r in labels.groupBy("toxic").count().collect()}
    if not rates.get(1):
        return None
    rate = F.when(F.col("toxic") == 1, rates[1]).otherwise(rates.get(0, 1.0))
    chosen = stored(
        labels.where(F.pmod(F.xxhash64("doc_id", F.lit("toxic")), F.lit(1_000_000)) < rate * 1_000_000), "toxicity-labels"
    )
    sample = stored(docs.where("text IS NOT NULL").select("doc_id", "text").join(chosen, "doc_id"), "toxicity-sample")
    codes = mine_patterns(sample)
    if not len(codes):
        return None
    patterns = Patterns(codes)

    def vote(batches):
        for rows, data, offsets in text_slices(batches):
            text, which = patterns.find(data, offsets)
            lists = np.split(which.astype(np.int32), np.searchsorted(text, np.arange(1, rows.num_rows)))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("toxic"), rows.column("insults"), pa.array([x.tolist() for x in lists], pa.list_(pa.int32()))],
                ["doc_id", "toxic", "insults", "patterns"],
            )

    insults = F.array_intersect(F.split(F.lower("text"), r"[^\p{L}]+"), F.array(*map(F.lit, LEXICON)))
    seen = sample.select("doc_id", "toxic", "text", F.coalesce(insults, F.array().cast("array<string>")).alias("insults"))
    rows = seen.mapInArrow(vote, "doc_id long, toxic int, insults array<string>, patterns array<int>").collect()
    rows.sort(key=lambda r: r["doc_id"])
    found = np.zeros((len(rows), len(codes)), bool)
    words = np.zeros((len(rows), len(LEXICON)), bool)
    for k, r in enumerate(rows):
        found[k, r["patterns"]] = True
        words[k, [LEXICON.index(w) for w in r["insults"]]] = True
    toxic = np.array([r["toxic"] == 1 for r in rows])
    voters = np.concatenate([words[:, words.any(axis=0)], found[:, choose_voters(found, toxic)]], axis=1)
    posterior = label_model(voters)
    weights, bias = fit_linear(found, posterior)
    return patterns, weights, bias


def score_texts(docs: DataFrame, model: tuple[Patterns, np.ndarray, float] | None) -> DataFrame:
    """``doc_id, score`` of every document from its whole text."""

    def apply(batches):
        for rows, data, offsets in text_slices(batches):
            score = np.zeros(rows.num_rows)
            if model:
                patterns, weights, bias = model
                text, which = patterns.find(data, offsets)
                score = 1 / (1 + np.exp(-np.clip(np.bincount(text, weights[which], rows.num_rows) + bias, -30, 30)))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(apply, "doc_id long, score double")


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Score and prediction of every document, learned from labelled documents that aren't held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
    model = train(docs, labels.select("doc_id", F.col("toxic").cast("int")))
    return score_texts(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
