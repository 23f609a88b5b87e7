"""Typing raw text: strict decimal, whole-number and ISO-date parsing, flags and names.

Bronze keeps every value as delivered text.  Staging types it with the rule that a
value which is not cleanly a number or a date becomes NULL and the row survives.
Spark's own casts accept more than that (exponents, bare years, padded dates), so
each parser first checks the text against the accepted shape and only then casts,
all inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, digits, and an optional point followed by digits.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Four, two and two digits separated by dashes.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Text to ``DECIMAL(precision, scale)``, rounded half up; NULL if malformed or too large.

    Surrounding spaces are ignored.  ``'1,250.00'``, ``'n/a'``, ``'1e3'`` and ``''`` give NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(f"decimal({precision},{scale})"))


def safe_integer(c: Column | str) -> Column:
    """Text to a whole number: parsed as a decimal and rounded half up (``'2.5'`` gives 3)."""
    return safe_decimal(c, 38, 0).try_cast("bigint")


def safe_date(c: Column | str) -> Column:
    """Text to a date when it is ``yyyy-MM-dd`` naming a real day, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(ISO_DATE_TEXT), t.try_cast("date"))


def normalize_code(c: Column | str) -> Column:
    """``LOWER(TRIM(c))``; NULL stays NULL and empty stays empty."""
    return F.lower(F.trim(_col(c)))


def proper_name(c: Column | str) -> Column:
    """Trimmed text with each space-separated word capitalised and the rest lower-cased."""
    return F.initcap(F.trim(_col(c)))


def parse_flag(c: Column | str) -> Column:
    """True exactly when the lower-cased, untrimmed text equals ``'true'``; never NULL."""
    return F.lower(_col(c)).eqNullSafe(F.lit("true"))


def is_cast_failure(raw: Column | str, typed: Column | str) -> Column:
    """True when a raw value was present but its typed form is NULL."""
    return _col(raw).isNotNull() & _col(typed).isNull()
