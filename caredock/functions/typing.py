"""Typing of the text fields the billing and health feeds send."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PATIENT_ID_PATTERN = r"^[0-9]+(\.0+)?\z"
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

TRUE_TOKENS = ["true", "1"]
FALSE_TOKENS = ["false", "0"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_patient_id(c: Column | str) -> Column:
    """Digits, optionally followed by a point and zeros, as a bigint; else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PATIENT_ID_PATTERN), F.regexp_extract(t, r"^([0-9]+)", 1).try_cast("bigint"))


def parse_money(c: Column | str) -> Column:
    """Money text rounded half up to two places as decimal(10,2).

    Null when the text is not an optional minus, digits and an optional
    fraction, or when the rounded value is too large for decimal(10,2).
    One cast rounds the string once and finds what is too large.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(MONEY_PATTERN), t.try_cast("decimal(10,2)"))


def parse_claim(c: Column | str) -> Column:
    """``true``/``1`` and ``false``/``0``, trimmed and ignoring case; else null."""
    t = F.lower(F.trim(_col(c)))
    return F.when(t.isin(TRUE_TOKENS), F.lit(True)).when(t.isin(FALSE_TOKENS), F.lit(False))


def normalize_zip(c: Column | str) -> Column:
    """Trim and drop one trailing ``.0``; leading zeros and short codes stay."""
    return F.regexp_replace(F.trim(_col(c)), r"\.0\z", "")


def zip_as_number(c: Column | str) -> Column:
    """A normalised zip as its integer value without leading zeros.

    Zips that are not whole numbers give null, as an integer column would
    have refused them.
    """
    z = _col(c)
    return F.when(z.rlike(r"^[0-9]+\z"), z.try_cast("bigint").cast("string"))
