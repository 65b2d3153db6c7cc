"""Text cleaning for rows loaded from exports: line endings, case folding, markers, numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, or a bare fraction such as '.2'.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
# An integer field: optional minus sign and digits.
INTEGER_PATTERN = r"^-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(line: Column | str) -> Column:
    """Remove one trailing carriage return, as left by files with CRLF line ends."""
    return F.regexp_replace(_col(line), "\r\\z", "")


def fold_upper(value: Column | str) -> Column:
    """Trim surrounding spaces and upper-case, so 'Key', ' key' and 'KEY' are one value."""
    return F.upper(F.trim(_col(value)))


def fold_lower(value: Column | str) -> Column:
    """Trim surrounding spaces and lower-case."""
    return F.lower(F.trim(_col(value)))


def parse_decimal(value: Column | str) -> Column:
    """Read trimmed text as a double when it is a decimal number ('.2', '0.2000', '45.'), else null."""
    t = F.trim(_col(value))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double")).otherwise(F.lit(None).cast("double"))


def parse_integer(value: Column | str, type_name: str) -> Column:
    """Read trimmed text as an int or bigint when it is digits that fit the type, else null.

    An empty field gives null too; callers tell a bad field from an empty one
    with ``integer_field_ok``.
    """
    t = F.trim(_col(value))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(type_name)).otherwise(F.lit(None).cast(type_name))


def integer_field_ok(value: Column | str, type_name: str) -> Column:
    """True when the trimmed field is empty or an integer that fits the type."""
    t = F.trim(_col(value))
    return (t == F.lit("")) | (t.rlike(INTEGER_PATTERN) & t.try_cast(type_name).isNotNull())
