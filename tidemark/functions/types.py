"""Anchored text patterns and exact conversions from text to Spark types.

``try_cast`` alone is too lenient for inference (it accepts ``2024`` as a date
and ``1d`` as a double) and rounds decimals, so every test pairs an anchored
pattern with the cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOOLEAN = r"^(?i)(true|false)$"
# Inference: an integer has no leading zero (0 itself is allowed).
INTEGER = r"^[+-]?(0|[1-9][0-9]*)$"
PLAIN_DECIMAL = r"^[+-]?(0|[1-9][0-9]*)\.[0-9]+$"
EXPONENT = r"^[+-]?(0|[1-9][0-9]*)(\.[0-9]+)?[eE][+-]?[0-9]+$"
# Conversion: digits as written, leading zeros allowed.
DIGITS = r"^[+-]?[0-9]+$"
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
FLOATING = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DAY_FIRST_DATE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"
DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"

MAX_PRECISION = 38


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_boolean(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c.rlike(BOOLEAN), F.lower(c) == "true")


def to_bigint(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c.rlike(DIGITS), c.try_cast("bigint"))


def to_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Plain notation with at most ``scale`` fraction digits; never rounded."""
    c = _col(c)
    pattern = rf"^[+-]?[0-9]+(\.[0-9]{{1,{scale}}})?$" if scale > 0 else DIGITS
    return F.when(c.rlike(pattern), c.try_cast(f"decimal({precision},{scale})"))


def to_double(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c.rlike(FLOATING), c.try_cast("double"))


def iso_date(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def day_first_date(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c.rlike(DAY_FIRST_DATE), F.try_to_date(c, "dd-MM-yyyy"))


def to_date(c: Column | str) -> Column:
    """A valid ``yyyy-MM-dd`` or ``dd-MM-yyyy`` date."""
    return F.coalesce(iso_date(c), day_first_date(c))


def date_time(c: Column | str) -> Column:
    """A valid ``yyyy-MM-dd HH:mm:ss`` (blank or 'T' between), no zone."""
    c = _col(c)
    return F.when(c.rlike(DATE_TIME), F.regexp_replace(c, "T", " ").try_cast("timestamp_ntz"))


def to_timestamp_ntz(c: Column | str) -> Column:
    """A date-time, or a ``yyyy-MM-dd`` date at midnight."""
    return F.coalesce(date_time(c), iso_date(c).cast("timestamp_ntz"))


def convert(c: Column | str, data_type: str) -> Column:
    """Convert text exactly to ``data_type`` (a lower-case Spark SQL type name); NULL when it does not convert."""
    c = _col(c)
    t = data_type.strip().lower()
    if t == "string":
        return c
    if t == "boolean":
        return to_boolean(c)
    if t in ("bigint", "long", "int", "integer", "smallint", "tinyint"):
        return to_bigint(c).cast(t) if t not in ("bigint", "long") else to_bigint(c)
    if t.startswith("decimal"):
        p, s = [int(x) for x in t[t.index("(") + 1:t.index(")")].split(",")]
        return to_decimal(c, p, s)
    if t in ("double", "float"):
        return to_double(c).cast(t)
    if t == "date":
        return to_date(c)
    if t in ("timestamp_ntz", "timestamp"):
        return to_timestamp_ntz(c).cast(t)
    raise ValueError(f"no text conversion for type {data_type!r}")
