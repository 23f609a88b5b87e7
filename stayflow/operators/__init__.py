"""Generic DataFrame operators that know nothing about rentals."""

from stayflow.operators.dedup import latest_per_key
from stayflow.operators.relational import (
    attach_metrics,
    avg_where,
    count_where,
    enrich,
    not_cancelled,
    outside,
    require_keys,
    sum_where,
)
from stayflow.operators.sketches import distinct_estimate

__all__ = [
    "attach_metrics",
    "avg_where",
    "count_where",
    "distinct_estimate",
    "enrich",
    "latest_per_key",
    "not_cancelled",
    "outside",
    "require_keys",
    "sum_where",
]
