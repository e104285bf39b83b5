"""Spelling variants against brute force over all pairs of words."""

import collections
import random
import re

from caredock.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k:] == b[k + 1 :] or a[k + 1 :] == b[k + 1 :]


def expected(n):
    out = {}
    for w in n:
        around = [v for v in n if near(w, v)]
        best = min(around, key=lambda v: (-n[v], v), default=None)
        out[w] = (best if best and n[best] >= 2 * n[w] else None, len(around))
    return out


def check(spark, n, common):
    got = {r["word"]: r for r in spelling.variants(spark.createDataFrame(list(n.items()), "word string, n long"), common).collect()}
    want = expected(n)
    assert got.keys() == n.keys()
    for w, (form, n_near) in want.items():
        root = w
        while want[root][0]:
            root = want[root][0]
        r = got[w]
        assert (r["form"], r["n_near"], r["root"], r["n"], r["form_n"]) == (form, n_near, root, n[w], n.get(form)), w


def test_all_pairs_of_crowded_words(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(5, 8))) for _ in range(700)}
    words |= {"aaaaaa", "aaaaa", "aaaaaaa", "ababab", "bababa"}
    n = {w: rng.choice([3, 3, 6, 12, 30, 70, 150]) for w in sorted(words)}
    for common in (1, 8, 32):
        check(spark, n, common)


def test_few_words_and_none(spark):
    check(spark, {"colour": 40, "color": 100, "colr": 3, "single": 7}, 32)
    assert spelling.variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_of_texts(spark):
    texts = ["Colour COLOUR colour? ÀÉ-Été x1y", None, "", "123 ...", "colour's naïve naïve naïve " * 2]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(0, texts[0], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word int")
    runs = spelling.runs(docs)
    low = str.maketrans(spelling.UPPER, spelling.LOWER)
    want = collections.Counter(w for _, t, _ in rows if t for w in re.findall("[A-Za-zÀ-ÿ]+", t.translate(low)))
    assert collections.Counter(r["run"] for r in runs.collect()) == want
    counted = spelling.word_counts(runs.withColumnRenamed("run", "word"))
    assert {r["word"]: r["n"] for r in counted.collect()} == {w: c for w, c in want.items() if len(w) >= 5 and c >= 3}
