"""Document operators against brute force, on small made-up texts."""

import collections
import hashlib
import os
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from caredock.llm import disclosure, host_quality, language_id, licenses, mixing, near_duplicates, pieces, repeats, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG = " ".join(f"word{i % 997} and{i % 13}" for i in range(9000))
PASSAGE = " ".join(f"shared{i}" for i in range(60))


def made_up():
    """Copies, near copies, shared passages, odd texts, nulls and repeated rows."""
    rng = np.random.default_rng(3)
    base = [" ".join(rng.choice(["sun", "moon", "Tree", "of", "the", "river", "stone"], 90)) + f" end{i}" for i in range(25)]
    near = [b.replace("sun", "sky", 1) for b in base[:8]]
    texts = base + near + base[:4] + [f"{a} {PASSAGE} {b}" for a, b in zip(base[:6], base[6:12])]
    texts += [None, "", " \n\t", "one", "one two", "ü€漢字 ▁ " * 30, "x" * 3000, "aaa " * 300, LONG, LONG + " tail", "a\nb\na\n\na c"]
    texts += ["reach me: j.doe@mail.example.org or +1 (017) 555-7713, 10.0.0.255, 4111 1111 1111 1111.", "1.2.3.4.5.6.7.8 999.1.1.1 a@b c@d.e_f@g.h"]
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, 0) for i, t in enumerate(texts)]
    return rows + [rows[2]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA).repartition(3)


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_measures(docs):
    for r in host_quality.measure(docs).collect():
        w, lines = tokens(r["text"]), [x for x in (r["text"] or "").split("\n") if tokens(x)]
        seen = collections.Counter(zip(w, w[1:], w[2:]))
        repeated = {i + k for i, g in enumerate(zip(w, w[1:], w[2:])) if seen[g] > 1 for k in range(3)}
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", r["text"] or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(r[m] for m in host_quality.MEASURES) == want


def test_a_bad_host_loses_all_documents(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, good if i % 10 == 0 or i >= 200 else "short", "en", "bad" if i < 200 else f"good{i % 5}", 0) for i in range(600)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert {r["source"] for r in host_quality.keep_good_documents(df).select("source").distinct().collect()} == {f"good{i}" for i in range(5)}


def test_repeated_strings(docs):
    rows = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    seen = collections.Counter(t[i : i + 200] for _, t in rows for i in range(len(t) - 199))
    want = []
    for doc_id, t in rows:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                gone[i : i + 200] = True
        want.append((doc_id, len(t), int(gone.sum()), hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()))
    for limit in (2000, 1):  # by index, and by digest
        got = repeats.remove_repeats(docs, index_pieces=limit).select("doc_id", "n_bytes", "n_removed", F.sha2("kept", 256))
        assert sorted(map(tuple, got.collect())) == sorted(want)


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates(docs, words):
    sets = {}
    for r in docs.collect():
        w = (r["text"] or "").encode().lower().split()
        sets[r["doc_id"]] = {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    lowest = {i: i for i in sets}
    for _ in range(5):
        for i, a in sets.items():
            for j, b in sets.items():
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    lowest[i] = min(lowest[i], lowest[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(docs, words).collect()}
    assert got == {i: (len(sets[i]), lowest[i]) for i in sets}


def test_large_groups_are_linked_in_blocks(docs, monkeypatch):
    whole = {tuple(r) for r in near_duplicates.near_duplicates(docs, 2).collect()}
    monkeypatch.setattr(near_duplicates, "GROUP_BYTES", 1500)
    assert {tuple(r) for r in near_duplicates.near_duplicates(docs, 2).collect()} == whole


PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    luhn = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
    return [True, all(int(x) <= 255 for x in value.split(".") if x.isdigit()), 12 <= len(digits) <= 19 and luhn, 9 <= len(digits) <= 15][kind]


def test_personal_data(docs):
    for r in docs.select("text", disclosure.personal_data(F.coalesce("text", F.lit(""))).alias("found")).collect():
        want = sorted((m.start(), k, m.end(), m[0]) for k, p in enumerate(PATTERNS) for m in re.finditer(p, r["text"] or "") if valid(k, m[0]))
        assert [tuple(x) for x in r["found"]] == want


def test_a_name_beside_an_address_discloses_it(spark):
    # made-up people
    rows = [(i, f"note {i} from Zebulon at zeb@mail.example.org on topic{i} of the day", "en", "s", 0) for i in range(5)]
    rows += [(10 + i, f"plain words of the day number {i} from here at noon", "en", "s", 0) for i in range(40)]
    clean = [r["text"] for r in disclosure.sanitise(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert not any("Zebulon" in t or "@" in t for t in clean) and sum("of the day" in t for t in clean) == 45


def test_a_name_far_from_an_address_is_removed_everywhere(spark):
    # made-up people
    filler = "plain words of the day " * 30
    rows = [(i, f"Dear Zebulon, {filler} Zebulon! {filler} zeb@mail.example.org", "en", "s", 0) for i in range(5)]
    rows += [(10 + i, f"{filler} number {i}", "en", "s", 0) for i in range(40)]
    rows = [(i, f"{t} {i}", *rest) for i, t, *rest in rows]
    clean = [r["text"] for r in disclosure.sanitise(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert not any("Zebulon" in t or "@" in t for t in clean) and all(filler in t for t in clean)


def test_an_address_in_a_single_text_has_disclosing_terms(spark):
    # made-up people
    rows = [(0, "Zebulon wrote plain words from zeb@mail.example.org", "en", "s", 0)]
    rows += [(i, f"plain words wrote from number {i % 50}", "en", "s", 0) for i in range(1, 200)]
    clean = disclosure.sanitise(spark.createDataFrame(rows, SCHEMA)).where("doc_id = 0").first()["text"]
    assert clean == " wrote plain words from <EMAIL>"


def test_copies_of_a_text_do_not_hide_a_name(spark):
    # made-up people; one text is there 300 times
    texts = [f"Zebulon wrote note{i} from zeb@mail.example.org" for i in range(3)]
    rows = [(i, t, "en", "s", 0) for i, t in enumerate(texts + texts[:1] * 300 + [f"plain words number{i}" for i in range(700)])]
    clean = disclosure.sanitise(spark.createDataFrame(rows, SCHEMA))
    assert clean.where("text like '%Zebulon%'").count() == 0 and clean.where("text like 'plain words%'").count() == 700


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (1 + i % 9), "en", None if i % 5 == 4 else f"s{i % 5}", 0) for i in range(3000)]
    taken = mixing.mix(spark.createDataFrame(rows, SCHEMA)).toPandas()
    per = taken.assign(taken=taken["size"] * taken.copies).groupby("source", dropna=False).agg({"target": "first", "taken": "sum"})
    assert abs(per.target.sum() - taken["size"].sum()) < 1e-6 and taken.copies.max() <= 3
    assert (abs(per.taken - per.target) <= 9).all()
    weights = per.target / per.target.iloc[0]
    assert list(weights.round(6)) == [1, 2, 3, 1, 2]


def test_license_spellings(spark):
    mit = dict(licenses.KNOWN[::-1])["MIT"]
    texts = ["Copyright (c) 2020 A. Nobody\n\n" + mit.upper().replace(". ", ".\n"), "text\nlicensed under the apache licence, version 2.0", "none", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["license"], r["notices"]) for r in licenses.scan_licenses(df).collect()}
    assert got[0][0] == "MIT" and got[1] == (None, ["Apache-2.0"]) and got[2] == got[3] == (None, [])


def test_licenses_with_a_title(spark):
    known = dict(licenses.KNOWN[::-1])
    titles = {"MIT": ["MIT License", "The MIT License (MIT)", "# MIT License"], "ISC": ["ISC License", "The ISC License"], "0BSD": ["Zero-Clause BSD", "BSD Zero Clause License"]}
    texts = [(name, f"{title}\n\nCopyright (c) 2020 A. Nobody\n\n" + known[name].replace(" COPYRIGHT HOLDERS", "\nCOPYRIGHT HOLDERS")) for name in titles for title in titles[name]]
    df = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    assert {r["doc_id"]: r["license"] for r in licenses.scan_licenses(df).collect()} == {i: name for i, (name, _) in enumerate(texts)}


def test_full_texts_and_headers(spark, tmp_path):
    folder = Path(licenses.__file__).with_name("license_texts")
    full = [f for f in sorted(folder.glob("*/*.txt")) if not f.name.startswith("header")]
    header = """# Licensed under the Apache License, Version 2.0 (the "License"); you may not
# use this file except in compliance with the License. You may obtain a copy of
# the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
import os"""
    texts = [f.read_text() for f in full] + [header]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["license"], r["notices"]) for r in licenses.scan_licenses(df).collect()}
    assert [got[i][0] for i in range(len(full))] == [f.parent.name for f in full]
    assert got[len(full)] == (None, ["Apache-2.0"])
    # a made-up licence in a folder of the caller's
    (tmp_path / "Own 1.0").mkdir()
    (tmp_path / "Own 1.0" / "text.txt").write_text("Use it as you like,\nbut keep this text.")
    own = spark.createDataFrame([(1, "use it as you like, but\nkeep this text")], "doc_id long, text string")
    assert licenses.scan_licenses(own, licenses.known_licenses(spark, str(tmp_path))).first()["license"] == "Own 1.0"


def test_pieces_round_trip(docs):
    v = pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    back = pieces.decode(pieces.encode(docs, v), v)
    assert sorted(map(str, back.select("doc_id", "text").collect())) == sorted(map(str, docs.select("doc_id", "text").collect()))


def test_pieces_are_the_best_ones():
    names = [b"a", b"b", b"ab", b" ", b" a", b"ba", b" ab"] + [b""] * 256
    scores = [-3.0, -3.0, -4.0, -2.0, -4.5, -3.5, -9.0] + [0.0] * 256
    v = pieces.build_vocabulary(names, scores, list(range(7, 263)))

    def best(text):
        if not text:
            return 0.0
        return max(s + best(text[len(n) :]) for n, s in zip(names, scores) if n and text.startswith(n))

    for text in (b"abba", b"ab ab", b"bbbab a", b"a"):
        ids, counts = pieces.encode_texts(v, np.frombuffer(text, np.uint8), np.array([0, len(text)]))
        assert b"".join(names[i] for i in ids) == b" " + text and counts.tolist() == [len(ids)]
        assert sum(scores[i] for i in ids) == pytest.approx(best(b" " + text))


def test_languages_held_out(spark, root_mid):
    docs = spark.read.parquet(f"{root_mid}/documents.parquet")
    texts, labels = language_id.labelled_windows(docs.where("doc_id % 2 = 0"), 120)
    got = language_id.predict_languages(docs.where("doc_id % 2 = 1"), language_id.train(texts, labels)).join(docs, "doc_id")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = spark.createDataFrame([(1, None), (2, "12 %"), (3, "")], "doc_id long, text string")
    assert {r["lang_pred"] for r in language_id.predict_languages(odd, language_id.train(texts[:50], labels[:50])).collect()} == {"und"}


def test_toxicity_held_out(spark):
    # made-up texts: some hold insults, some of these in a language without a lexicon
    rng, rows = np.random.default_rng(5), []
    for i in range(900):
        words = list(rng.choice(["river", "stone", "green", "paper", "window", "silver"], 40))
        if i % 5 == 0:
            words[int(rng.integers(40))] = ["idiot", "blarfuk"][i // 5 % 2]
            words[int(rng.integers(40))] = ["moron", "blarfuk"][i // 5 % 2]
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(df.select("doc_id", "text"), df.where("doc_id < 600").select("doc_id", "toxic"))
    scored = toxicity.score_texts(df.where("doc_id >= 600"), model).join(df, "doc_id")
    assert scored.where("(score >= 0.3) != (toxic = 1)").count() <= 3


OPERATORS = {
    "quality": lambda d: host_quality.keep_good_documents(d),
    "repeats": lambda d: repeats.remove_repeats(d),
    "personal": lambda d: disclosure.sanitise(d),
    "near": lambda d: near_duplicates.keep_one_of_each(d),
    "mix": lambda d: mixing.mixed_documents(d),
    "licenses": lambda d: licenses.scan_licenses(d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_clashing_columns(docs, name):
    assert OPERATORS[name](docs.limit(0)).count() == 0
    clashing = docs.limit(5).withColumns({c: F.lit(1) for c in ("n_words", "_key", "id", "size", "copies", "target", "kept", "digest")})
    OPERATORS[name](clashing).count()


@pytest.mark.parametrize(
    "keep", [host_quality.keep_good_documents, near_duplicates.keep_one_of_each, disclosure.sanitise, mixing.mixed_documents]
)
def test_other_columns_keep_their_values(docs, keep):
    names = ["n_words", "_key", "_doc", "_marks", "_text", "id", "size", "copies", "target", "kept", "digest", "terms"]
    clashing = docs.withColumns({c: F.concat(F.lit(f"{c} "), F.col("doc_id")) for c in names})
    got = keep(clashing)
    assert got.columns == clashing.columns
    rows = got.collect()
    assert rows and all(r[c] == f"{c} {r['doc_id']}" for r in rows for c in names)
