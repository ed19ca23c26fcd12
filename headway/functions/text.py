"""Typing of numeric text as the GTFS readers give it (every column a string)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a
# bare fraction.  No exponent, no NaN/Infinity, no hexadecimal.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A decimal integer: digits only (sequences and epoch seconds are never negative).
INTEGER_PATTERN = r"^[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """The text without white space of any kind around it."""
    return F.trim(_col(c), F.lit(" \t\n\x0b\f\r"))


def is_integer_text(c: Column | str) -> Column:
    """True when the text, trimmed, is a run of decimal digits."""
    return trimmed(c).rlike(INTEGER_PATTERN)


def integer_text(c: Column | str, to: str = "int") -> Column:
    """Trimmed digit text as an integer; null for anything else or on overflow."""
    t = trimmed(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(to))


def decimal_number(c: Column | str) -> Column:
    """Trimmed decimal text as a double; null when empty or not a plain number."""
    t = trimmed(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def blank_to_null(c: Column | str) -> Column:
    """The value as given, or null when it is empty after trimming."""
    c = _col(c)
    return F.when(trimmed(c) != "", c)
