"""Exact ratios and means with half-up rounding.

Spark's ``avg`` over decimals is itself rounded to six places, so rounding it again
can cross a tie.  These helpers divide a sum by a count in wide decimal arithmetic
(20 fractional digits, exact for any realistic count) and round once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def div_round(num: Column | str, den: Column | str, places: int = 2, num_type: str = "decimal(20,2)") -> Column:
    """``ROUND(num / den, places)`` computed exactly, half away from zero; NULL when ``den`` is 0 or NULL.

    ``num`` is cast to ``num_type`` (a decimal of at most 20 digits) and ``den`` to
    ``decimal(19,0)``, which gives a quotient with 20 fractional digits.
    """
    den_d = _col(den).cast("decimal(19,0)")
    q = F.try_divide(_col(num).cast(num_type), F.when(den_d != 0, den_d))
    return F.round(q, places)


def percent(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """``ROUND(num * 100 / NULLIF(den, 0), places)`` for whole-number counts, exact."""
    return div_round(_col(num).cast("decimal(19,0)") * F.lit(100), den, places, "decimal(20,0)")


def exact_mean(total: Column | str, count: Column | str, places: int = 2, num_type: str = "decimal(20,2)") -> Column:
    """Mean from a decimal sum and a count, rounded half up once; NULL for a zero count."""
    return div_round(total, count, places, num_type)


def mean_as_double(total: Column | str, count: Column | str) -> Column:
    """Unrounded mean as a double, NULL for a zero count."""
    c = _col(count)
    return F.when(c > 0, _col(total).cast("double") / c.cast("double"))


def row_mean(cols, places: int = 2, num_type: str = "decimal(6,1)") -> Column:
    """Mean of several decimal columns of one row, exact and rounded half up once; NULL if
    any input is NULL."""
    cs = [_col(c) for c in cols]
    total = cs[0]
    for c in cs[1:]:
        total = total + c
    return div_round(total, F.lit(len(cs)), places, num_type)
