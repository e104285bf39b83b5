"""Date parsing and calendar parts.

A feed date is valid when, after trimming spaces, it is ``yyyy-MM-dd``
optionally followed by one space and ``hh:mm:ss`` with an optional fraction,
and it names a real calendar day. The shape is checked first because Spark's
casts accept partial forms such as ``2025`` or trailing junk.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO day with an optional time; \z so a trailing line break never matches.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"
US_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
DAY_FIRST_DATE_PATTERN = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_valid_date(c: Column | str) -> Column:
    """The day named by a valid feed date, else null (time of day dropped).

    Behind the shape check the first ten characters are exactly
    ``yyyy-MM-dd``, so a plain date cast (null for an impossible day) reads
    them; it is cheaper than a pattern-driven parse.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(ISO_DATE_PATTERN), F.substring(t, 1, 10).try_cast("date"))


def parse_any_date(c: Column | str) -> Column:
    """The day named in any of the three known formats; the first match wins.

    Formats in order: ISO day with optional time, ``MM/dd/yyyy``,
    ``dd-MM-yyyy``. Anything else, blank or null gives null.
    """
    t = F.trim(_col(c))
    return (
        F.when(t.rlike(ISO_DATE_PATTERN), F.substring(t, 1, 10).try_cast("date"))
        .when(t.rlike(US_DATE_PATTERN), F.try_to_date(t, "MM/dd/yyyy"))
        .when(t.rlike(DAY_FIRST_DATE_PATTERN), F.try_to_date(t, "dd-MM-yyyy"))
    )


def date_id(c: Column | str) -> Column:
    """A date as the integer ``yyyyMMdd``."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def year_month(c: Column | str) -> Column:
    """A date as the integer ``yyyyMM``."""
    d = _col(c)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def date_from_id(c: Column | str) -> Column:
    """Inverse of :func:`date_id`."""
    n = _col(c)
    return F.make_date((n / 10000).cast("int"), (n / 100).cast("int") % 100, n % 100)


def weekday_name(c: Column | str) -> Column:
    """Full English weekday name, Monday to Sunday."""
    return F.date_format(_col(c), "EEEE")
