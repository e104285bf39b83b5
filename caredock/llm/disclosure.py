"""Personal data and the terms that give it away, in DataFrame functions only.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers in
every whole text. Each distinct value found is a protected entity. All words of
the texts that hold it are then weighed by information content: with document
counts over the corpus, a term that tells most of what the entity's own
identity would tell (pointwise mutual information near the entity's information
content) discloses it, and is marked wherever it stands in those texts.

Defined cases: a null text is empty. Copies of one text count once, so copying
doesn't create evidence. Repeated rows get the same spans. An empty table gives
an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caredock.llm.tables import bind, read_table, stored, words

# Possessive forms of the plain patterns: they match the same spans without trying a long run of letters from each letter.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone", "term")
WORD = r"[^\x20\x09-\x0D]++"

SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def find(text: Column, pattern: str, kind: int, wanted=lambda value: F.lit(True)) -> Column:
    """All wanted matches with their places in characters, summed up from the pieces between them."""

    def placed(parts: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("out"))

        def step(done: Column, part: Column) -> Column:
            begin = done["at"] + F.length(part["gap"])
            end = begin + F.length(part["value"])
            found = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value"))
            out = F.when(wanted(part["value"]), F.array_append(done["out"], found)).otherwise(done["out"])
            return F.struct(end.alias("at"), out.alias("out"))

        return F.aggregate(parts, start, step, lambda done: done["out"])

    def zipped(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), F.lit(1), F.size(matches))
        pairs = F.zip_with(matches, gaps, lambda m, g: F.struct(m.alias("value"), g.alias("gap")))
        return F.when(F.size(matches) > 0, placed(pairs)).otherwise(F.array().cast(SPANS))

    return bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), zipped)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def personal_data(text: Column) -> Column:
    """Valid findings of all four kinds, by place."""
    none = F.array().cast(SPANS)
    byte = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    email = F.when(F.contains(text, F.lit("@")), find(text, EMAIL, 0))
    ip = F.filter(find(text, IP, 1), lambda x: x["value"].rlike(rf"^{byte}(?:\.{byte}){{3}}$"))
    card = F.filter(
        find(text, CARD, 2),
        lambda x: bind(_digits(x["value"]), lambda d: F.when(F.length(d).between(12, 19), _luhn(d)).otherwise(F.lit(False))),
    )
    phone = F.when(
        F.contains(text, F.lit("+")), F.filter(find(text, PHONE, 3), lambda x: F.length(_digits(x["value"])).between(9, 15))
    )
    return F.sort_array(F.concat(*[F.coalesce(x, none) for x in (email, ip, card, phone)]))


def plain_term(word: Column) -> Column:
    return F.regexp_replace(F.lower(word), r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")


def _without(text: Column, spans: Column) -> Column:
    """The text with findings blanked out; all other characters keep their places."""

    def step(done: Column, s: Column) -> Column:
        begin, end = F.greatest(done["at"], s["start"]), F.greatest(done["at"], s["end"])
        gap = F.substring(text, done["at"] + 1, begin - done["at"])
        return F.struct(end.alias("at"), F.concat(done["out"], F.array(gap, F.repeat(F.lit(" "), end - begin))).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    rest = lambda d: F.concat(F.concat_ws("", d["out"]), F.substring(text, d["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)


def _terms(text: Column) -> Column:
    return F.filter(F.array_distinct(F.transform(words(text), plain_term)), lambda t: F.length(t) >= 3)


def disclosing_terms(found: DataFrame, share: float = 0.8) -> DataFrame:
    """``_text, telling``: the terms of each text that give at least ``share`` of an entity's information in it away.

    How surely a term points at an entity is estimated with one more text that holds the term without the entity. This
    lowers the estimate most for terms seen in few texts, and lets values that occur in a single text be weighed too.
    """
    firsts = stored(found.groupBy("_text").agg(F.min("_row").alias("_row")).select("_row"), "distinct-texts")
    total = firsts.agg(F.count("*").cast("double")).scalar()

    def tells_enough(n_both: str, n_entity: str) -> Column:
        gain = F.log2(total * F.col(n_both) / ((F.col("n_term") + 1) * F.col(n_entity)))
        return gain >= share * F.log2(total / F.col(n_entity))

    # mostly far fewer than the texts, so that the terms needn't be shuffled to leave them out
    copies = stored(found.select("_row").join(firsts, "_row", "left_anti"), "copies")
    texts = found.select("_row", "terms").join(copies, "_row", "left_anti")
    n_term = texts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    holders = found.where(F.size("spans") > 0).dropDuplicates(["_text"])
    held = holders.select("_text", F.explode(F.array_distinct("spans.value")).alias("entity"))
    # entities that stand in the same texts have the same counts, so each such set is weighed once
    sets = held.groupBy("entity").agg(F.count("*").alias("n_entity"), F.bit_xor("_text").alias("set"))
    held = stored(held.join(sets, "entity").select("_text", "set", "n_entity").distinct(), "entity-sets")
    most = held.groupBy("_text").agg(F.max("n_entity").alias("most"))
    # a term too common for the most frequent entity of a text, even if always beside it, is too common for all
    rare = holders.join(most, "_text").select("_text", "most", F.explode("terms").alias("term")).join(n_term, "term").where(tells_enough("most", "most"))
    pairs = stored(rare.join(held, "_text").select("_text", "set", "n_entity", "term", "n_term"), "pairs")
    telling = pairs.groupBy("set", "n_entity", "term", "n_term").agg(F.count("*").alias("n_both")).where(tells_enough("n_both", "n_entity"))
    return pairs.join(telling, ["set", "n_entity", "term"], "left_semi").groupBy("_text").agg(F.collect_set("term").alias("telling"))


def find_disclosures(docs: DataFrame) -> DataFrame:
    """``_key, doc_id, spans, terms`` per document: pattern findings, and spans of disclosing terms.

    ``_key`` identifies a document's id and text.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", "text").alias("_key"), F.xxhash64("text").alias("_text"))
    located = keyed.select("doc_id", "_key", "_text", bind(personal_data(F.col("text")), lambda s: F.struct(s.alias("spans"), _without(F.col("text"), s).alias("rest"))).alias("f"))
    rest = F.when(F.size("f.spans") > 0, F.col("f.rest"))
    columns = (F.monotonically_increasing_id().alias("_row"), "doc_id", "_key", "_text", "f.spans", rest.alias("rest"), _terms(F.col("f.rest")).alias("terms"))
    found = stored(located.select(*columns), "findings")
    telling = stored(disclosing_terms(found), "disclosing")
    marks = (
        found.where(F.size("spans") > 0)
        .select("_text", "rest")
        .dropDuplicates(["_text"])
        .join(telling, "_text")
        .select("_text", find(F.col("rest"), WORD, 4, lambda w: F.array_contains("telling", plain_term(w))).alias("terms"))
    )
    named = F.transform("terms", lambda s: F.struct(s["start"], s["kind"], s["end"], plain_term(s["value"]).alias("value")))
    marks = stored(marks.select("_text", named.alias("terms")), "marks")
    return found.select("doc_id", "_key", "_text", "spans").join(marks, "_text", "left").select("doc_id", "_key", "spans", F.coalesce("terms", F.array().cast(SPANS)).alias("terms"))


def sanitise(docs: DataFrame) -> DataFrame:
    """The documents with findings replaced by their kind and disclosing terms generalised (numbers) or removed."""
    found = find_disclosures(docs)
    marks = found.select("_key", F.sort_array(F.concat("spans", "terms")).alias("_marks")).where(F.size("_marks") > 0).distinct()
    tags = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS[:4]])

    def tag(s: Column) -> Column:
        return F.when(s["kind"] < 4, F.get(tags, s["kind"])).when(s["value"].rlike("[0-9]"), "<NUMBER>").otherwise("")

    def step(done: Column, s: Column) -> Column:
        gap = F.substring("text", done["at"] + 1, s["start"] - done["at"])
        return F.when(s["start"] < done["at"], F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["out"].alias("out"))).otherwise(
            F.struct(s["end"].alias("at"), F.concat(done["out"], F.array(gap, tag(s))).alias("out"))
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    rest = lambda d: F.concat(F.concat_ws("", d["out"]), F.substring("text", d["at"] + 1, F.length("text")))
    clean = F.when(F.col("_marks").isNull(), F.col("text")).otherwise(F.aggregate("_marks", start, step, rest))
    # The whole row travels as one value, so that its own columns may have any name.
    keyed = docs.select(F.struct("*").alias("_doc"), "text", F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("_key"))
    marked = keyed.join(marks.hint("merge"), "_key", "left")
    return marked.select(*[clean.alias(c) if c == "text" else F.col("_doc")[c].alias(c) for c in docs.columns])


def disclosures_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts and spans of personal data and disclosing terms in every document."""
    found = find_disclosures(read_table(spark, root, "documents").select("doc_id", "text"))
    names = F.array(*map(F.lit, KINDS))
    written = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])))
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{name}") for k, name in enumerate(KINDS[:4])],
        F.sha2(written(F.col("spans")), 256).alias("base_sha256"),
        written(F.sort_array(F.concat("spans", "terms"))).alias("spans"),
    )
