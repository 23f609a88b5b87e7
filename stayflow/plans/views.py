"""The staging models as SQL, for views that other tools read by name.

They give the same rows as ``stayflow.plans.staging``.  A view needs SQL text because the catalog
keeps text, and it names the raw files themselves, so files that arrive later are read too.
"""

from __future__ import annotations

from collections.abc import Sequence

from stayflow.functions.parse import DECIMAL_TEXT, ISO_DATE_TEXT
from stayflow.sources.schemas import BOOKINGS, HOSTS, LISTINGS, REVIEWS, Entity


def _decimal(c: str, precision: int, scale: int) -> str:
    return f"CASE WHEN trim({c}) RLIKE r'{DECIMAL_TEXT}' THEN try_cast(trim({c}) AS DECIMAL({precision},{scale})) END"


def _number(c: str, precision: int, scale: int) -> str:
    return f"{_decimal(c, precision, scale)} AS {c}"


def _integer(c: str) -> str:
    return f"try_cast({_decimal(c, 38, 0)} AS BIGINT) AS {c}"


def _date(c: str) -> str:
    return f"CASE WHEN trim({c}) RLIKE r'{ISO_DATE_TEXT}' THEN try_cast(trim({c}) AS DATE) END AS {c}"


def _trimmed(c: str) -> str:
    return f"trim({c}) AS {c}"


def _code(c: str) -> str:
    return f"lower(trim({c})) AS {c}"


def _flag(c: str, name: str) -> str:
    return f"lower({c}) <=> 'true' AS {name}"


SUB_RATINGS = ("cleanliness", "communication", "location", "value")
_SUM = " + ".join(_decimal(c, 3, 1) for c in SUB_RATINGS)

STAGED: dict[str, tuple[Entity, tuple[str, ...], list[str]]] = {
    "stg_listings": (LISTINGS, ("listing_id", "host_id"), [
        "listing_id", "host_id", *map(_trimmed, ("neighbourhood", "city", "country", "room_type")), _number("price_usd", 10, 2),
        *map(_integer, ("min_nights", "max_nights", "availability_365")), _number("rating", 4, 2), _integer("review_count"),
        _date("created_at"), _date("ingestion_date"),
    ]),
    "stg_bookings": (BOOKINGS, ("booking_id", "listing_id"), [
        "booking_id", "listing_id", "guest_id", "host_id", _date("check_in"), _date("check_out"), _integer("nights"),
        _number("total_price_usd", 10, 2), _code("booking_status"), _code("payment_method"), _date("created_at"), _date("ingestion_date"),
    ]),
    "stg_reviews": (REVIEWS, ("review_id",), [
        "review_id", "booking_id", "listing_id", "reviewer_id", *(_number(c, 3, 1) for c in ("rating", *SUB_RATINGS)),
        f"CAST(round(({_SUM}) / 4, 2) AS DOUBLE) AS avg_sub_rating", _trimmed("review_text"), _date("reviewed_at"), _date("ingestion_date"),
    ]),
    "stg_hosts": (HOSTS, ("host_id",), [
        "host_id", "initcap(trim(host_name)) AS host_name", _code("host_email"), _date("host_since"), _trimmed("city"), _trimmed("country"),
        _flag("superhost", "is_superhost"), _integer("total_listings"), _number("response_rate", 5, 2), _number("acceptance_rate", 5, 2),
        _flag("identity_verified", "is_identity_verified"), _date("ingestion_date"),
    ]),
}


def staging_query(name: str, paths: Sequence[str]) -> str:
    """The staging model ``name`` over the raw files in the folders ``paths`` (Parquet)."""
    entity, keys, columns = STAGED[name]
    raw = [c if c != "ingestion_date" else "CAST(ingestion_date AS STRING) AS ingestion_date" for c in entity.raw_columns]
    source = " UNION ALL ".join(f"SELECT {', '.join(raw)} FROM parquet.`{path}`" for path in paths)
    present = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return f"SELECT {', '.join(columns)} FROM ({source}) WHERE {present}"
