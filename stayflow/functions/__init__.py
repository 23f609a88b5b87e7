"""Column-level helpers: typing raw text, exact rounding and calendar keys."""

from stayflow.functions.numeric import div_round, exact_mean, mean_as_double, percent, row_mean
from stayflow.functions.parse import (
    is_cast_failure,
    normalize_code,
    parse_flag,
    proper_name,
    safe_date,
    safe_decimal,
    safe_integer,
)
from stayflow.functions.temporal import month_key, stamp, utc_day, utc_midnight, utc_next_midnight

__all__ = [
    "div_round",
    "exact_mean",
    "is_cast_failure",
    "mean_as_double",
    "month_key",
    "normalize_code",
    "parse_flag",
    "percent",
    "proper_name",
    "row_mean",
    "safe_date",
    "safe_decimal",
    "safe_integer",
    "stamp",
    "utc_day",
    "utc_midnight",
    "utc_next_midnight",
]
