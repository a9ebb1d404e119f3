"""Typed conversion of cleansed staging text.

Every converter returns NULL for text that does not have the expected shape, so
bad values never fail a job under ANSI mode; callers count the failures.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHORT_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"
_INTEGER = r"^-?[0-9]+\z"
_AMOUNT = r"^-?[0-9]{1,8}(\.[0-9]{1,2})?\z"


def parse_short_date(col: Column, pivot_year: int) -> Column:
    """Parse ``M/d/yy`` (one or two digit month and day, exactly two year digits).

    The century is chosen explicitly: the year is the latest year ending in ``yy``
    that is not after ``pivot_year``.  With a pivot of 2024, 51 means 1951 and 00
    means 2000.  Impossible dates (month 13, 30 February) give NULL.
    """
    century = (pivot_year // 100) * 100
    month = F.regexp_extract(col, _SHORT_DATE, 1)
    day = F.regexp_extract(col, _SHORT_DATE, 2)
    yy = F.regexp_extract(col, _SHORT_DATE, 3).try_cast("int")
    year = F.when(yy + F.lit(century) > F.lit(pivot_year), yy + F.lit(century - 100)).otherwise(
        yy + F.lit(century)
    )
    iso = F.concat_ws("-", year.cast("string"), month, day)
    return F.when(col.rlike(_SHORT_DATE), F.try_to_date(iso, "y-M-d"))


def parse_int(col: Column) -> Column:
    """An optional minus and digits that fit a 32-bit integer; anything else is NULL."""
    return F.when(col.rlike(_INTEGER), col.try_cast("int"))


def parse_decimal(col: Column) -> Column:
    """An optional minus, 1 to 8 digits and optionally a point with 1 or 2 digits,
    as decimal(10,2); thousands separators and words give NULL."""
    return F.when(col.rlike(_AMOUNT), col.try_cast("decimal(10,2)"))


def parse_bool(col: Column) -> Column:
    """``true`` or ``false`` in any case; anything else (``yes``, empty) is NULL."""
    lowered = F.lower(col)
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


def timestamp_literal(value) -> Column:
    """A ``timestamp_ntz`` literal that does not depend on the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
