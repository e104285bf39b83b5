"""Licence scans by canonical digest lookup.

A text is brought to a canonical form that ignores what licensors vary: case,
punctuation, line breaks, a leading title, copyright lines and equivalent
spellings. The digest
of the entire form is then joined to the digests of known licence texts. The
whole document is looked up, and each of its lines and paragraphs that speaks of
a licence, as notices and standard headers usually stand by themselves.

Known texts come from a folder with one subfolder per licence, named by its
identifier, that holds full texts and standard headers as text files. The folder
``license_texts`` beside this module is used unless the caller names another.

Defined cases: a null text, or one that canonicalises to nothing, has no
licence. Repeated rows get the same answer. An empty table gives an empty result.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caredock.llm.tables import bind, read_table, stored

_AS_IS = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL '
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
    "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN "
    "ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF "
    "THIS SOFTWARE."
)

# Short texts and one-line notices that are always known: (licence, text).
KNOWN = [
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice "
        "and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS "
        'PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
        "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT "
        "HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, "
        "ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies. " + _AS_IS,
    ),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. " + _AS_IS),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]

# Equivalent spellings, each pattern with the form it takes.
SPELLINGS = {
    "licence": "license",
    "sub license": "sublicense",
    "non infringement": "noninfringement",
    "copyright owner": "copyright holder",
    "merchantibility": "merchantability",
    "https": "http",
}


# Lines that name the copyright holder; a wrapped sentence may also start with the word.
COPYRIGHT = (
    r"(?m)^[^\p{L}\p{N}\n]*(?:copyright(?!\s+(?:holder|owner|law|licen[cs]e|interest|and|or|on|in|to)\b|\s+(?:holder|owner)s)|\(c\)|©|all rights reserved)"
    r"(?![^\n]*\bnotice\b)[^\n]*$"
)
# A first line such as "The MIT License (MIT)", if text follows it.
TITLE = r"\A[^\p{L}\p{N}]*+(?![^\n]*\b(?:under|licen[cs]ed)\b)[^\n]{0,60}\b(?:licen[cs]e|bsd)\b[^\p{L}\p{N}\n]*(?:\([^)\n]{1,40}\)[^\p{L}\p{N}\n]*)?\n(?=[^\p{L}\p{N}]*+[\p{L}\p{N}])"


def canonical(text: Column) -> Column:
    """Lower case, no title or copyright lines, words only, one spelling."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), COPYRIGHT, " "), TITLE, " ")
    plain = F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))
    for variant, form in SPELLINGS.items():
        plain = F.regexp_replace(plain, rf"\b{variant}", form)
    return plain


def digest(text: Column) -> Column:
    return bind(canonical(text), lambda c: F.when(c != "", F.sha2(c, 256)))


def known_licenses(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """``license, text`` of all known texts, those of ``folder`` included."""
    rows = list(KNOWN)
    if folder is None:
        rows += [(f.parent.name, f.read_text(encoding="utf-8")) for f in sorted(Path(__file__).with_name("license_texts").glob("*/*.txt"))]
    table = spark.createDataFrame(rows, "license string, text string")
    if folder is None:
        return table
    files = spark.read.text(f"{folder.rstrip('/')}/*/*.txt", wholetext=True)
    return table.union(files.select(F.url_decode(F.element_at(F.split("_metadata.file_path", "/"), -2)), "value"))


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``doc_id, digest, license, notices``: the licence that the whole text is, and those its lines and paragraphs name.

    ``known`` has the columns ``license, text``.
    """
    known = known_licenses(docs.sparkSession) if known is None else known
    # licences are published with and without the advice on how to apply them
    terms = F.regexp_extract("text", r"(?s)\A.*\bEND OF TERMS AND CONDITIONS\b", 0)
    table = known.select("license", F.explode(F.array("text", terms)).alias("text")).select("license", digest(F.col("text")).alias("digest"))
    table = stored(table.where("digest is not null").groupBy("digest").agg(F.min("license").alias("license")), "known-licenses")
    parts = F.concat(F.split("text", "\n"), F.split("text", r"\n[^\p{L}\p{N}\n]*+\n"))
    lines = F.filter(F.array_distinct(parts), lambda x: x.rlike("(?i)licen[cs]e|copying|permission"))
    digests = docs.select("doc_id", digest(F.col("text")).alias("digest"), F.array_distinct(F.transform(lines, digest)).alias("lines"))
    units = stored(digests.withColumn("_row", F.monotonically_increasing_id()), "digests")
    named = (
        units.select("_row", F.explode("lines").alias("digest"))
        .join(table, "digest")
        .groupBy("_row")
        .agg(F.sort_array(F.collect_set("license")).alias("notices"))
    )
    return (
        units.join(table, "digest", "left")
        .join(named, "_row", "left")
        .select("doc_id", "digest", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
    )


def licenses_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Licences of every document: the one its entire text is, and the notices in it."""
    return scan_licenses(read_table(spark, root, "documents").select("doc_id", "text"), known_licenses(spark, folder))
