"""The declared data-quality suite: 58 checks over raw, staged and intermediate tables.

Checked relations are the bronze tables as stored, the staging models over them (not
deduplicated) and full builds of the two keyed models.  The report holds one row per
check with its failure count; the gate fails a run on any failure except repeated keys
in bronze, which re-deliveries always cause.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.operators.quality import (
    check_accepted_values,
    check_relationship,
    check_unique,
    null_counts,
    profile_checks,
)
from stayflow.operators.relational import outside
from stayflow.plans import intermediate, staging
from stayflow.plans.layers import Bronze
from stayflow.sources.schemas import BOOKING_STATUSES, REVIEW_RATINGS, ROOM_TYPES

# Declared not-null checks per relation.
NOT_NULL = {
    "raw_listings": ("listing_id", "host_id", "price_usd"),
    "raw_bookings": ("booking_id", "listing_id"),
    "raw_reviews": ("review_id", "rating"),
    "raw_hosts": ("host_id",),
    "stg_listings": ("listing_id", "host_id", "price_usd", "room_type", "rating", "city", "ingestion_date"),
    "stg_bookings": ("booking_id", "listing_id", "host_id", "booking_status", "total_price_usd", "check_in", "check_out"),
    "stg_reviews": ("review_id", "listing_id", "rating", "cleanliness", "communication"),
    "stg_hosts": ("host_id", "host_name", "is_superhost", "response_rate"),
    "int_bookings_enriched": ("booking_id", "listing_id", "host_id", "total_price_usd"),
    "int_listings_with_metrics": ("listing_id", "city"),
}
# Declared unique columns: the key of each relation.
UNIQUE = {
    "raw_listings": "listing_id",
    "raw_bookings": "booking_id",
    "raw_reviews": "review_id",
    "raw_hosts": "host_id",
    "stg_listings": "listing_id",
    "stg_bookings": "booking_id",
    "stg_reviews": "review_id",
    "stg_hosts": "host_id",
    "int_bookings_enriched": "booking_id",
    "int_listings_with_metrics": "listing_id",
}
# Declared accepted values: (relation, column, values).
ACCEPTED_VALUES = (
    ("raw_listings", "room_type", ROOM_TYPES),
    ("raw_bookings", "booking_status", BOOKING_STATUSES),
    ("stg_listings", "room_type", ROOM_TYPES),
    ("stg_bookings", "booking_status", BOOKING_STATUSES),
    ("stg_reviews", "rating", REVIEW_RATINGS),
)
# Declared relationships: (child relation, column, parent relation, parent column).
RELATIONSHIPS = (
    ("stg_bookings", "listing_id", "stg_listings", "listing_id"),
    ("stg_reviews", "listing_id", "stg_listings", "listing_id"),
)
# Raw-table unique checks report re-deliveries but never fail the gate.
NON_GATING = {("raw_listings", "unique"), ("raw_bookings", "unique"), ("raw_reviews", "unique"), ("raw_hosts", "unique")}

REPORT_COLUMNS = ["table_name", "check_name", "column_name", "failures", "passed"]


@dataclass(frozen=True)
class Relations:
    """The ten checked relations by name."""

    tables: dict[str, DataFrame]

    @classmethod
    def of(cls, bronze: Bronze, enriched: DataFrame | None = None, listing_metrics: DataFrame | None = None) -> Relations:
        t = {
            "raw_listings": bronze.listings,
            "raw_bookings": bronze.bookings,
            "raw_reviews": bronze.reviews,
            "raw_hosts": bronze.hosts,
            "stg_listings": staging.stg_listings(bronze.listings),
            "stg_bookings": staging.stg_bookings(bronze.bookings),
            "stg_reviews": staging.stg_reviews(bronze.reviews),
            "stg_hosts": staging.stg_hosts(bronze.hosts),
            "int_bookings_enriched": enriched if enriched is not None else intermediate.int_bookings_enriched(bronze),
            "int_listings_with_metrics": (
                listing_metrics if listing_metrics is not None else intermediate.int_listings_with_metrics(bronze)
            ),
        }
        return cls(t)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


# Assertions: each returns the violating rows.


def assert_positive_revenue(enriched: DataFrame) -> DataFrame:
    """Non-cancelled bookings (NULL status excluded) priced at zero or less."""
    bad = (F.col("booking_status") != "cancelled") & (F.col("total_price_usd") <= 0)
    return enriched.where(bad).select("booking_id", "total_price_usd", "booking_status")


def assert_checkout_after_checkin(bookings: DataFrame) -> DataFrame:
    """Bookings whose check-out is on or before check-in."""
    return bookings.where(F.col("check_out") <= F.col("check_in")).select("booking_id", "check_in", "check_out", "nights")


def assert_valid_rating_range(reviews: DataFrame) -> DataFrame:
    """Reviews with any of the five ratings outside 1 to 5 (inclusive); NULLs never trigger."""
    names = ["rating", "cleanliness", "communication", "location", "value"]
    bad = reduce(lambda a, b: a | b, [outside(c, 1, 5) for c in names])
    return reviews.where(bad).select("review_id", "listing_id", *names)


def assert_no_orphan_bookings(bookings: DataFrame, listings: DataFrame) -> DataFrame:
    """Bookings whose listing_id equals no listing's."""
    parents = listings.select(F.col("listing_id").alias("__p"))
    return bookings.join(parents, bookings["listing_id"] == F.col("__p"), "left_anti").select(
        "booking_id", "listing_id", "total_price_usd"
    )


ASSERTIONS = (
    ("stg_bookings", "assert_checkout_after_checkin"),
    ("stg_bookings", "assert_no_orphan_bookings"),
    ("stg_reviews", "assert_valid_rating_range"),
    ("int_bookings_enriched", "assert_positive_revenue"),
)


def assertion(rel: Relations, name: str) -> DataFrame:
    if name == "assert_positive_revenue":
        return assert_positive_revenue(rel["int_bookings_enriched"])
    if name == "assert_checkout_after_checkin":
        return assert_checkout_after_checkin(rel["stg_bookings"])
    if name == "assert_valid_rating_range":
        return assert_valid_rating_range(rel["stg_reviews"])
    if name == "assert_no_orphan_bookings":
        return assert_no_orphan_bookings(rel["stg_bookings"], rel["stg_listings"])
    raise KeyError(name)


# Per-check reports.


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def not_null_report(rel: Relations) -> DataFrame:
    """``table_name, column_name, failures`` for all 37 not-null checks, zeros included."""
    return _union([
        null_counts(rel[t], cols).select(F.lit(t).alias("table_name"), "column_name", F.col("failures").cast("bigint"))
        for t, cols in NOT_NULL.items()
    ])


def unique_report(rel: Relations) -> DataFrame:
    """``table_name, column_name, value, occurrences`` for values repeated in a unique column."""
    return _union([
        check_unique(rel[t], c).select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "occurrences")
        for t, c in UNIQUE.items()
    ])


def _rating_text(c: str):
    return F.col(c).cast("decimal(3,1)").cast("string")


def accepted_values_report(rel: Relations) -> DataFrame:
    """``table_name, column_name, value, occurrences`` for values outside the declared lists."""
    frames = []
    for t, c, values in ACCEPTED_VALUES:
        text = _rating_text(c) if t == "stg_reviews" else None
        frames.append(
            check_accepted_values(rel[t], c, values, text).select(
                F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "occurrences"
            )
        )
    return _union(frames)


def relationships_report(rel: Relations) -> DataFrame:
    """``table_name, column_name, value, occurrences`` for child values with no parent."""
    return _union([
        check_relationship(rel[child], col, rel[parent], field).select(
            F.lit(child).alias("table_name"), F.lit(col).alias("column_name"), "value", "occurrences"
        )
        for child, col, parent, field in RELATIONSHIPS
    ])


def _count_row(df: DataFrame, table: str, check: str, column: str | None, measure=None) -> DataFrame:
    m = F.count(F.lit(1)) if measure is None else measure
    return df.agg(F.coalesce(m, F.lit(0)).cast("bigint").alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
        F.lit(column).cast("string").alias("column_name"), "failures",
    )


def _assertion_conditions(table: str) -> dict:
    """Row predicates of the assertions that filter a single relation."""
    if table == "stg_bookings":
        return {"assert_checkout_after_checkin": F.col("check_out") <= F.col("check_in")}
    if table == "stg_reviews":
        names = ["rating", "cleanliness", "communication", "location", "value"]
        return {"assert_valid_rating_range": reduce(lambda a, b: a | b, [outside(c, 1, 5) for c in names])}
    if table == "int_bookings_enriched":
        return {"assert_positive_revenue": (F.col("booking_status") != "cancelled") & (F.col("total_price_usd") <= 0)}
    return {}


def _profile_rows(rel: Relations, table: str) -> DataFrame:
    """One relation's not-null, unique, accepted-values and single-table assertion counts,
    from one scan, as report rows."""
    accepted = next(((c, v) for t, c, v in ACCEPTED_VALUES if t == table), None)
    conditions = _assertion_conditions(table)
    profile = profile_checks(rel[table], NOT_NULL[table], UNIQUE[table], accepted, conditions)
    entries = [("not_null", c, f"not_null:{c}") for c in NOT_NULL[table]]
    entries.append(("unique", UNIQUE[table], f"unique:{UNIQUE[table]}"))
    if accepted is not None:
        entries.append(("accepted_values", accepted[0], f"accepted_values:{accepted[0]}"))
    entries += [(name, None, name) for name in conditions]
    stacked = profile.select(F.explode(F.array(*[
        F.struct(
            F.lit(check).alias("check_name"),
            F.lit(column).cast("string").alias("column_name"),
            F.coalesce(F.col(f"`{field}`"), F.lit(0)).cast("bigint").alias("failures"),
        )
        for check, column, field in entries
    ])).alias("r"))
    return stacked.select(F.lit(table).alias("table_name"), "r.check_name", "r.column_name", "r.failures")


def quality_report(rel: Relations, tables: Collection[str] = tuple(NOT_NULL)) -> DataFrame:
    """All 58 checks, or those of some tables: ``table_name, check_name, column_name, failures, passed``.

    Each relation is scanned once for its not-null, unique and accepted-values checks and
    its row assertions; the relationships and orphan bookings take one anti-join each.
    """
    frames = [_profile_rows(rel, t) for t in NOT_NULL if t in tables]
    for child, col, parent, field in RELATIONSHIPS:
        if child not in tables:
            continue
        frames.append(_count_row(
            check_relationship(rel[child], col, rel[parent], field), child, "relationships", col,
            F.sum("occurrences"),
        ))
    if "stg_bookings" in tables:
        frames.append(_count_row(assertion(rel, "assert_no_orphan_bookings"), "stg_bookings", "assert_no_orphan_bookings", None))
    report = _union(frames)
    return report.withColumn("passed", F.col("failures") == 0).select(*REPORT_COLUMNS)


def quality_gate(report: DataFrame) -> DataFrame:
    """One row: checks run, checks failed, gating failures and whether the run passes."""
    non_gating = reduce(
        lambda a, b: a | b,
        [(F.col("table_name") == t) & (F.col("check_name") == c) for t, c in sorted(NON_GATING)],
    )
    failed = ~F.col("passed")
    return report.agg(
        F.count(F.lit(1)).cast("bigint").alias("checks_run"),
        F.count_if(failed).cast("bigint").alias("checks_failed"),
        F.count_if(failed & ~non_gating).cast("bigint").alias("gating_failures"),
    ).withColumn("passed", F.col("gating_failures") == 0)


# DuckDB reference SQL over the raw tables (see stayflow.plans.sql_text).
_ASSERTION_CTES = (
    "assert_positive_revenue AS (SELECT booking_id, total_price_usd, booking_status FROM int_bookings_enriched "
    "WHERE booking_status != 'cancelled' AND total_price_usd <= 0),\n"
    "assert_checkout_after_checkin AS (SELECT booking_id, check_in, check_out, nights FROM stg_bookings "
    "WHERE check_out <= check_in),\n"
    "assert_valid_rating_range AS (SELECT review_id, listing_id, rating, cleanliness, communication, location, "
    "value FROM stg_reviews WHERE rating NOT BETWEEN 1 AND 5 OR cleanliness NOT BETWEEN 1 AND 5 "
    "OR communication NOT BETWEEN 1 AND 5 OR location NOT BETWEEN 1 AND 5 OR value NOT BETWEEN 1 AND 5),\n"
    "assert_no_orphan_bookings AS (SELECT b.booking_id, b.listing_id, b.total_price_usd FROM stg_bookings b "
    "LEFT JOIN (SELECT DISTINCT listing_id FROM stg_listings) l ON b.listing_id = l.listing_id "
    "WHERE l.listing_id IS NULL)"
)


def _not_null_selects() -> list[str]:
    return [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) "
        f"AS failures FROM {t}"
        for t, cols in NOT_NULL.items() for c in cols
    ]


def _unique_selects() -> list[str]:
    return [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
        f"CAST(count(*) AS BIGINT) AS occurrences FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
        for t, c in UNIQUE.items()
    ]


def _accepted_selects() -> list[str]:
    out = []
    for t, c, values in ACCEPTED_VALUES:
        listed = ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in values)
        out.append(
            f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
            f"CAST(count(*) AS BIGINT) AS occurrences FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({listed}) "
            f"GROUP BY {c}"
        )
    return out


def _relationship_selects() -> list[str]:
    return [
        f"SELECT '{child}' AS table_name, '{col}' AS column_name, {col} AS value, "
        f"CAST(count(*) AS BIGINT) AS occurrences FROM {child} WHERE {col} IS NOT NULL "
        f"AND {col} NOT IN (SELECT {field} FROM {parent} WHERE {field} IS NOT NULL) GROUP BY {col}"
        for child, col, parent, field in RELATIONSHIPS
    ]


def _report_cte() -> str:
    rows = [f"SELECT table_name, 'not_null' AS check_name, column_name, failures FROM ({q})" for q in _not_null_selects()]
    rows += [
        f"SELECT '{t}', 'unique', '{c}', (SELECT CAST(count(*) AS BIGINT) FROM ({q}))"
        for (t, c), q in zip(UNIQUE.items(), _unique_selects())
    ]
    rows += [
        f"SELECT '{t}', 'accepted_values', '{c}', (SELECT CAST(count(*) AS BIGINT) FROM ({q}))"
        for (t, c, _), q in zip(ACCEPTED_VALUES, _accepted_selects())
    ]
    rows += [
        f"SELECT '{child}', 'relationships', '{col}', (SELECT CAST(coalesce(sum(occurrences), 0) AS BIGINT) FROM ({q}))"
        for (child, col, _, _), q in zip(RELATIONSHIPS, _relationship_selects())
    ]
    rows += [
        f"SELECT '{t}', '{name}', CAST(NULL AS VARCHAR), (SELECT CAST(count(*) AS BIGINT) FROM {name})"
        for t, name in ASSERTIONS
    ]
    union = "\nUNION ALL ".join(rows)
    return f"report AS (SELECT table_name, check_name, column_name, failures, failures = 0 AS passed FROM ({union}))"


def _checks_sql(select: str, with_report: bool = False) -> str:
    from stayflow.plans.sql_text import rental_ctes

    report = f",\n{_report_cte()}" if with_report else ""
    return f"WITH {rental_ctes()},\n{_ASSERTION_CTES}{report}\n{select}"


_GATING = "NOT passed AND NOT (" + " OR ".join(
    f"(table_name = '{t}' AND check_name = '{c}')" for t, c in sorted(NON_GATING)
) + ")"

CHECK_NOT_NULL_SQL = _checks_sql("\nUNION ALL ".join(_not_null_selects()))
CHECK_UNIQUE_SQL = _checks_sql("\nUNION ALL ".join(_unique_selects()))
CHECK_ACCEPTED_VALUES_SQL = _checks_sql("\nUNION ALL ".join(_accepted_selects()))
CHECK_RELATIONSHIPS_SQL = _checks_sql("\nUNION ALL ".join(_relationship_selects()))
ASSERT_POSITIVE_REVENUE_SQL = _checks_sql("SELECT * FROM assert_positive_revenue")
ASSERT_CHECKOUT_AFTER_CHECKIN_SQL = _checks_sql("SELECT * FROM assert_checkout_after_checkin")
ASSERT_VALID_RATING_RANGE_SQL = _checks_sql("SELECT * FROM assert_valid_rating_range")
ASSERT_NO_ORPHAN_BOOKINGS_SQL = _checks_sql("SELECT * FROM assert_no_orphan_bookings")
QUALITY_REPORT_SQL = _checks_sql("SELECT * FROM report", with_report=True)
QUALITY_GATE_SQL = _checks_sql(
    "SELECT CAST(count(*) AS BIGINT) AS checks_run, "
    "CAST(count(*) FILTER (WHERE NOT passed) AS BIGINT) AS checks_failed, "
    f"CAST(count(*) FILTER (WHERE {_GATING}) AS BIGINT) AS gating_failures, "
    f"count(*) FILTER (WHERE {_GATING}) = 0 AS passed FROM report",
    with_report=True,
)
