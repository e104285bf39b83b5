"""Derived labels used by the reports."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report bands of patient age: label and inclusive upper bound.
AGE_BANDS = [("0-17", 17), ("18-34", 34), ("35-49", 49), ("50-64", 64), ("65+", 129)]
UNKNOWN_AGE_BAND = "unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def alert_status(stock: Column | str, dispensed: Column | str, factor: float = 2) -> Column:
    """REPLENISH when stock is strictly below ``factor`` times dispensed, else OK.

    The product is taken in a wider type so it never overflows; a tie or a
    null gives OK.
    """
    s, d = _col(stock), _col(dispensed)
    threshold = d.cast("bigint") * F.lit(factor) if isinstance(factor, int) else d.cast("double") * F.lit(factor)
    return F.when(s < threshold, F.lit("REPLENISH")).otherwise(F.lit("OK"))


def age_band(age: Column | str) -> Column:
    """The report band of an age; ``unknown`` for null, negative or above 129."""
    a = _col(age)
    expr = None
    low = 0
    for label, high in AGE_BANDS:
        cond = (a >= low) & (a <= high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        low = high + 1
    return expr.otherwise(F.lit(UNKNOWN_AGE_BAND))


def fold_case_accents(c: Column | str) -> Column:
    """Upper-case text without diacritics.

    This is the grouping key a case- and accent-insensitive collation would
    use; surrounding spaces are kept. Accents written as separate marks are
    removed, composed letters become their base letter. It stays a built-in
    expression, so it runs inside whole-stage codegen.
    """
    return F.upper(F.translate(F.regexp_replace(_col(c), r"\p{M}+", ""), ACCENTED, UNACCENTED))


def _letters_with_marks() -> tuple[str, str]:
    """Every letter that Unicode composes from a base letter and marks, and its base letter."""
    pairs = [(ch, unicodedata.normalize("NFD", ch)) for ch in map(chr, range(0xC0, 0x2000))]
    composed = [(ch, d[0]) for ch, d in pairs if len(d) > 1 and all(unicodedata.combining(m) for m in d[1:])]
    # letters with a stroke, which Unicode doesn't decompose
    composed += zip("ØøĐđŁłĦħŦŧ", "OoDdLlHhTt")
    return "".join(a for a, _ in composed), "".join(b for _, b in composed)


ACCENTED, UNACCENTED = _letters_with_marks()
