"""Spelling variants of the corpus's words, found through a variable-length gram index.

A gram is a beginning or an end of a word. The dictionary counts the words behind
every gram and keeps the common ones only. Each word is then decomposed into two
grams of its own lengths: its shortest rare beginning and its shortest rare end,
each one letter longer than a gram of the dictionary. One edit leaves at least
one of the two whole, unless it falls where they overlap. So a word is listed
under both, and for every place in the overlap under the pair of common grams
around it, which is the merge of their two lists. Two words one edit apart always
meet in a list, and a list never holds more than ``common`` words, or those that
differ in one given letter. Words that meet are verified by their edit distance.

Defined cases: null and empty texts have no words. Repeated documents count every
time. Ties between equally common forms go to the smaller word in code-point
order. Empty tables give an empty result; other columns are ignored. A long
text is split into words at once, at about fifty bytes of memory a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caredock.llm.tables import stored

RUN = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def runs(documents: DataFrame) -> DataFrame:
    """``doc_id, run``: every run of Latin letters of every text, with A to Z in lower case."""
    text = F.translate("text", UPPER, LOWER)
    return documents.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(RUN), F.lit(0))).alias("run"))


def word_counts(words: DataFrame, letters: int = 5, times: int = 3) -> DataFrame:
    """``word, n`` of the words with at least so many letters that occur at least so many times."""
    return words.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= times)


def _listed(vocabulary: DataFrame, common: int) -> DataFrame:
    """``word, n, gram``: each word under all lists in which it can meet a word one edit away."""
    size = F.length("word")
    each = F.sequence(F.lit(1), size)
    grams = vocabulary.select(
        "word",
        F.explode(
            F.concat(
                F.transform(each, lambda k: F.struct(F.lit("<").alias("side"), F.substring("word", F.lit(1), k).alias("gram"))),
                F.transform(each, lambda k: F.struct(F.lit(">").alias("side"), F.substring("word", size - k + 1, k).alias("gram"))),
            )
        ).alias("g"),
    ).select("word", "g.*")
    dictionary = grams.groupBy("side", "gram").count().where(F.col("count") > common).select("side", "gram")
    # How far the dictionary reaches into each word, from its beginning and from its end.
    reach = (
        grams.join(dictionary, ["side", "gram"], "left_semi")
        .groupBy("word")
        .agg(
            F.max(F.when(F.col("side") == "<", F.length("gram")).otherwise(0)).alias("head"),
            F.max(F.when(F.col("side") == ">", F.length("gram")).otherwise(0)).alias("tail"),
        )
    )
    placed = vocabulary.join(reach, "word", "left").fillna(0, ["head", "tail"])

    def overlap(width: int) -> Column:
        """The word around each place that both common grams reach, without ``width`` letters there."""
        first = F.greatest(F.lit(0), size - width - F.col("tail"))
        last = F.least(F.col("head"), size - width)
        places = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
        return F.transform(
            places,
            lambda p: F.concat(F.substring("word", F.lit(1), p), F.lit("|"), F.substring("word", p + 1 + width, size)),
        )

    head = F.when(F.col("head") < size, F.concat(F.lit("<"), F.substring("word", F.lit(1), F.col("head") + 1)))
    tail = F.when(F.col("tail") < size, F.concat(F.lit(">"), F.substring("word", size - F.col("tail"), size)))
    lists = F.array_compact(F.concat(F.array(head, tail), overlap(0), overlap(1)))
    return placed.select("word", "n", F.explode(lists).alias("gram"))


def near_words(vocabulary: DataFrame, common: int = 32) -> DataFrame:
    """``word, near, near_n``: all pairs of words that differ by one inserted, deleted or replaced letter, both ways."""
    listed = _listed(vocabulary, common)
    other = listed.select("gram", F.col("word").alias("near"), F.col("n").alias("near_n"))
    met = listed.join(other, "gram").where((F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
    return met.select("word", "near", "near_n").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word that each word's forms lead to.

    Every round doubles the steps taken. A form is at least twice as common as
    its word, so a few rounds reach every end.
    """
    links = stored(forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")), "word-forms")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "word-roots")
        links = moved.drop("next")
        if moved.where(F.col("next").isNotNull()).isEmpty():
            return links


def variants(vocabulary: DataFrame, common: int = 32, factor: int = 2) -> DataFrame:
    """Each word with its usual form: ``word, form, root, n, n_near, form_n``.

    The form is the most common word one edit away, if it is at least
    ``factor`` times as common as the word itself.
    """
    vocabulary = stored(vocabulary.select("word", "n"), "vocabulary")
    best = near_words(vocabulary, common).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    )
    usual = -F.col("best.n") >= factor * F.col("n")
    formed = stored(
        vocabulary.join(best, "word", "left").select(
            "word",
            F.when(usual, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, -F.col("best.n")).alias("form_n"),
        ),
        "variants",
    )
    return formed.join(_roots(formed), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
