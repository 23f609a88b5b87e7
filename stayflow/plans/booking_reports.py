"""Reports over bookings: double bookings, returning guests, restated revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayflow.functions.numeric import percent
from stayflow.functions.parse import normalize_code
from stayflow.functions.temporal import month_key
from stayflow.operators.dedup import latest_per_key
from stayflow.operators.relational import not_cancelled, require_keys
from stayflow.plans.layers import Bronze
from stayflow.plans.marts import merge_revenue_partials, revenue_partials
from stayflow.plans.staging import BOOKING_TYPES, STAGING_KEYS


def conflicting_bookings(bookings: DataFrame) -> DataFrame:
    """Bookings that share a night with others of their listing, and which of all these was made first.

    Bookings are never paired.  A booking conflicts with all that begin before it ends, less those
    that end before it begins; both numbers come from running totals over a listing's days, so a
    listing with very many bookings costs one row for each day.  Who was first is then looked up by
    night, for conflicting bookings only.
    """
    columns = ["booking_id", "listing_id", "guest_id", "check_in", "check_out", "booking_status"]
    stays = bookings.where(not_cancelled("booking_status") & (F.col("check_in") < F.col("check_out"))).select(*columns, "created_at")
    moves = F.explode(F.array(
        F.struct(F.col("check_in").alias("day"), F.lit(1).alias("begin"), F.lit(0).alias("end")),
        F.struct(F.col("check_out").alias("day"), F.lit(0).alias("begin"), F.lit(1).alias("end")),
    ))
    days = stays.select("listing_id", moves.alias("m")).groupBy("listing_id", "m.day").agg(F.sum("m.begin").alias("begin"), F.sum("m.end").alias("end"))
    so_far = Window.partitionBy("listing_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = days.select(
        "listing_id", "day", (F.sum("begin").over(so_far) - F.col("begin")).alias("begun"), F.sum("end").over(so_far).alias("ended"),
    )
    # All days of a listing travel as one row, so that its bookings meet them in one join.
    totals = running.groupBy("listing_id").agg(
        F.map_from_entries(F.collect_list(F.struct("day", F.struct("begun", "ended")))).alias("_days")
    )
    counted = (
        stays.join(totals, "listing_id")
        .withColumn("conflicts", F.col("_days")[F.col("check_out")]["begun"] - F.col("_days")[F.col("check_in")]["ended"] - 1)
        .where("conflicts > 0").drop("_days")
    )
    made = F.struct(F.col("created_at").isNull().alias("undated"), "created_at", "booking_id")
    nights = counted.select("booking_id", "listing_id", made.alias("_made"), F.explode(F.sequence("check_in", F.date_sub("check_out", 1))).alias("night"))
    first = nights.groupBy("listing_id", "night").agg(F.min("_made").alias("_first"))
    firsts = nights.join(first, ["listing_id", "night"]).groupBy("booking_id").agg(F.min("_first")["booking_id"].alias("first_booking_id"))
    return counted.join(firsts, "booking_id").select(*columns, F.col("conflicts").cast("bigint").alias("conflicts"), "first_booking_id")


def guest_retention(bookings: DataFrame) -> DataFrame:
    """Guests by the month of their first stay, and how many of them stay again in each later month.

    Bookings are added up per guest and month first; all later steps see a guest once a month.
    """
    stays = bookings.where(not_cancelled("booking_status") & F.col("guest_id").isNotNull() & F.col("check_in").isNotNull())
    monthly = stays.groupBy("guest_id", month_key("check_in").alias("stay_month")).agg(
        F.count("*").alias("bookings"), F.sum("total_price_usd").alias("revenue")
    )
    known = monthly.withColumn("first_month", F.min("stay_month").over(Window.partitionBy("guest_id")))
    groups = known.groupBy("first_month", "stay_month").agg(
        F.count("*").alias("guests"), F.sum("bookings").cast("bigint").alias("total_bookings"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("total_revenue_usd"),
    )
    everyone = F.max(F.when(F.col("stay_month") == F.col("first_month"), F.col("guests"))).over(Window.partitionBy("first_month"))

    def months(c: str) -> Column:
        return F.substring(c, 1, 4).cast("bigint") * 12 + F.substring(c, 6, 2).cast("bigint")

    return groups.withColumn("first_month_guests", everyone).select(
        "first_month", "stay_month", (months("stay_month") - months("first_month")).alias("months_later"), "first_month_guests", "guests",
        percent("guests", "first_month_guests").cast("decimal(20,2)").alias("retention_pct"), "total_bookings", "total_revenue_usd",
    )


def _by_month(raw: DataFrame, key: str) -> DataFrame:
    """Each key's newest delivery as known at the end of each month, with the months it held for.

    ``_until`` is the month of the next delivery, null while there is none.
    """
    month = F.substring("ingestion_date", 1, 7)
    named = raw.where(F.col(key).isNotNull()).withColumn("_from", month).withColumn("_key", F.struct(key, "_from"))
    newest = latest_per_key(named, "_key").drop("_key")
    return newest.withColumn("_until", F.lead("_from").over(Window.partitionBy(key).orderBy("_from")))


def revenue_restatements(bronze: Bronze) -> DataFrame:
    """Revenue per check-in month as every past month's end knew it, and what changed since.

    No month is built anew.  Each delivery counts for the months until the next one of its key, and
    a booking counts while its listing is known.  Bookings are added up per listing and such span
    before they meet the listing's spans.
    """
    months = bronze.bookings.select("ingestion_date").union(bronze.listings.select("ingestion_date"))
    ends = sorted(r[0] for r in months.select(F.substring("ingestion_date", 1, 7)).distinct().collect())  # one per calendar month
    spans = ["_from", "_until"]
    delivered = _by_month(bronze.bookings, "booking_id")
    staged = require_keys(delivered, STAGING_KEYS["stg_bookings"]).select(
        "booking_id", "listing_id", normalize_code("booking_status").alias("booking_status"),
        *(BOOKING_TYPES[c](c).alias(c) for c in ("check_in", "total_price_usd")), *spans,
    )
    partial = revenue_partials(staged, ["listing_id", month_key("check_in").alias("booking_month"), *spans])
    listings = require_keys(_by_month(bronze.listings, "listing_id"), STAGING_KEYS["stg_listings"]).select(
        "listing_id", F.col("_from").alias("_known"), F.col("_until").alias("_unknown")
    )
    joined = partial.join(listings, "listing_id").withColumns({"_from": F.greatest("_from", "_known"), "_until": F.least("_until", "_unknown")})
    held = merge_revenue_partials(joined.where(F.col("_until").isNull() | (F.col("_from") < F.col("_until"))), ["booking_month", *spans])
    known_at = F.filter(F.array(*map(F.lit, ends)), lambda m: (m >= F.col("_from")) & (F.col("_until").isNull() | (m < F.col("_until"))))
    reports = held.withColumn("as_of_month", F.explode(known_at if ends else F.array().cast("array<string>"))).groupBy("as_of_month", "booking_month").agg(
        F.sum("total_bookings").alias("total_bookings"), F.sum("cancelled_bookings").alias("cancelled_bookings"),
        F.coalesce(F.sum("live_revenue"), F.lit(0)).cast("decimal(38,2)").alias("total_revenue_usd"),
    )
    last = F.max(F.when(F.col("as_of_month") == (ends[-1] if ends else ""), F.col("total_revenue_usd"))).over(Window.partitionBy("booking_month"))
    change = (F.coalesce(last, F.lit(0)) - F.col("total_revenue_usd")).cast("decimal(38,2)")
    return reports.withColumn("later_change_usd", change)


# DuckDB reference SQL over the raw tables (see stayflow.plans.sql_text).
def _bookings_sql(select: str) -> str:
    from stayflow.plans.sql_text import rental_ctes

    return f"WITH {rental_ctes()},\n{select}"


CONFLICTING_BOOKINGS_SQL = _bookings_sql(
    "stays AS (SELECT * FROM cur_bookings WHERE booking_status != 'cancelled' AND check_in < check_out) "
    "SELECT a.booking_id, a.listing_id, a.guest_id, a.check_in, a.check_out, a.booking_status, count(*) - 1 AS conflicts, "
    "first(b.booking_id ORDER BY b.created_at NULLS LAST, b.booking_id) AS first_booking_id "
    "FROM stays a JOIN stays b ON a.listing_id = b.listing_id AND a.check_in < b.check_out AND b.check_in < a.check_out "
    "GROUP BY ALL HAVING count(*) > 1"
)
GUEST_RETENTION_SQL = _bookings_sql(
    "stays AS (SELECT *, date_trunc('month', check_in) AS m, min(date_trunc('month', check_in)) OVER (PARTITION BY guest_id) AS f "
    "FROM cur_bookings WHERE booking_status != 'cancelled' AND guest_id IS NOT NULL AND check_in IS NOT NULL), "
    "sizes AS (SELECT f, count(DISTINCT guest_id) AS n FROM stays GROUP BY f) "
    "SELECT strftime(s.f, '%Y-%m') AS first_month, strftime(m, '%Y-%m') AS stay_month, datediff('month', s.f, m) AS months_later, "
    "any_value(n) AS first_month_guests, count(DISTINCT guest_id) AS guests, "
    "round(CAST(count(DISTINCT guest_id) AS DECIMAL(18,0)) * 100 / any_value(n), 2) AS retention_pct, count(*) AS total_bookings, "
    "coalesce(sum(total_price_usd), 0) AS total_revenue_usd FROM stays s JOIN sizes z ON s.f = z.f GROUP BY s.f, m"
)
