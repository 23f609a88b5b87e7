"""Consumer queries over the marts, plus reach and coverage figures over enriched bookings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayflow.functions.numeric import percent
from stayflow.functions.temporal import month_key
from stayflow.operators.relational import enrich
from stayflow.operators.sketches import distinct_estimate

def listings_by_revenue(mart_listings: DataFrame) -> DataFrame:
    """Every listing by revenue, highest first (NULLs last); no grouping, no limit."""
    return mart_listings.select("city", "room_type", "total_revenue_usd", "occupancy_rate").orderBy(
        F.desc_nulls_last("total_revenue_usd")
    )


def monthly_revenue_trend(mart_revenue: DataFrame) -> DataFrame:
    """Mart rows as stored, by month then revenue descending."""
    return mart_revenue.select("booking_month", "city", "total_revenue_usd", "cancellation_rate_pct").orderBy(
        F.asc_nulls_last("booking_month"), F.desc_nulls_last("total_revenue_usd")
    )


def superhost_comparison(mart_hosts: DataFrame) -> DataFrame:
    """Mean rating (unreviewed hosts count as 0), mean revenue and host count per superhost flag."""
    return mart_hosts.groupBy("is_superhost").agg(
        F.avg(F.col("avg_rating").cast("double")).alias("avg_rating"),
        F.avg(F.col("total_revenue_usd").cast("double")).alias("avg_total_revenue_usd"),
        F.count(F.lit(1)).alias("host_count"),
    )


def revenue_by_city(mart_revenue: DataFrame) -> DataFrame:
    """Revenue and bookings summed per country and city."""
    return mart_revenue.groupBy("country", "city").agg(
        F.sum("total_revenue_usd").cast("decimal(38,2)").alias("total_revenue_usd"),
        F.sum("total_bookings").cast("bigint").alias("total_bookings"),
    )


def city_scorecard(mart_listings: DataFrame, mart_revenue: DataFrame, mart_hosts: DataFrame) -> DataFrame:
    """Listings, hosts, bookings and revenue of every country and city that any mart has.

    The marts' rows are stacked and added up once, which keeps nulls together and needs no outer
    joins.  Hosts count where they live.
    """
    no_money = F.lit(0).cast("decimal(20,2)")

    def part(mart: DataFrame, listings=0, hosts=0, superhosts=0, bookings=0, cancelled=0, revenue=no_money) -> DataFrame:
        measures = {"listings": listings, "hosts": hosts, "superhosts": superhosts, "total_bookings": bookings, "cancelled_bookings": cancelled}
        columns = [(F.lit(m) if isinstance(m, int) else m).cast("bigint").alias(c) for c, m in measures.items()]
        return mart.select("country", "city", *columns, revenue.alias("total_revenue_usd"))

    stacked = part(mart_listings, listings=1).unionByName(
        part(mart_hosts, hosts=1, superhosts=F.coalesce("is_superhost", F.lit(False)))
    ).unionByName(
        part(mart_revenue, bookings=F.col("total_bookings"), cancelled=F.col("cancelled_bookings"), revenue=F.col("total_revenue_usd"))
    )
    counts = ["listings", "hosts", "superhosts", "total_bookings", "cancelled_bookings"]
    summed = stacked.groupBy("country", "city").agg(
        *(F.sum(c).alias(c) for c in counts), F.sum("total_revenue_usd").cast("decimal(38,2)").alias("total_revenue_usd")
    )
    return summed.withColumn("cancellation_rate_pct", percent("cancelled_bookings", "total_bookings").cast("decimal(20,2)"))


def host_tier_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Hosts of the newer host mart whose tier differs from the older one's, or that are new there."""
    old = before.select(
        F.col("host_id").alias("_id"), F.col("performance_tier").alias("tier_before"), F.col("avg_rating").alias("avg_rating_before")
    )
    joined = after.join(old, after["host_id"] == old["_id"], "left").where(~F.col("performance_tier").eqNullSafe(F.col("tier_before")))
    return joined.select(
        "host_id", "tier_before", F.col("performance_tier").alias("tier_after"), "avg_rating_before", F.col("avg_rating").alias("avg_rating_after")
    )


def host_tier_summary(mart_hosts: DataFrame) -> DataFrame:
    """Hosts, bookings and revenue per performance tier."""
    return mart_hosts.groupBy("performance_tier").agg(
        F.count(F.lit(1)).alias("host_count"),
        F.sum("total_bookings").cast("bigint").alias("total_bookings"),
        F.sum("total_revenue_usd").cast("decimal(38,2)").alias("total_revenue_usd"),
    )


def revenue_by_month(mart_revenue: DataFrame) -> DataFrame:
    """Bookings, cancellations and revenue summed per check-in month."""
    return mart_revenue.groupBy("booking_month").agg(
        F.sum("total_bookings").cast("bigint").alias("total_bookings"),
        F.sum("cancelled_bookings").cast("bigint").alias("cancelled_bookings"),
        F.sum("total_revenue_usd").cast("decimal(38,2)").alias("total_revenue_usd"),
    )


def cancellation_by_city(mart_revenue: DataFrame) -> DataFrame:
    """Cancellation rate from summed counts (not a mean of monthly rates)."""
    agg = mart_revenue.groupBy("country", "city").agg(
        F.sum("total_bookings").cast("bigint").alias("total_bookings"),
        F.sum("cancelled_bookings").cast("bigint").alias("cancelled_bookings"),
    )
    return agg.withColumn(
        "cancellation_rate_pct", percent("cancelled_bookings", "total_bookings").cast("decimal(20,2)")
    )


def orphan_reviews(reviews: DataFrame, enriched: DataFrame, listings: DataFrame) -> DataFrame:
    """Current reviews whose booking is NULL or unknown: they reach a listing but no host."""
    known_bookings = enriched.select(F.col("booking_id").alias("__b"))
    orphans = reviews.join(known_bookings, reviews["booking_id"] == F.col("__b"), "left_anti")
    known_listings = listings.select(F.col("listing_id").alias("__l"), F.lit(True).alias("__known"))
    flagged = orphans.join(known_listings, orphans["listing_id"] == F.col("__l"), "left")
    return flagged.select(
        "review_id", "booking_id", "listing_id", F.coalesce(F.col("__known"), F.lit(False)).alias("listing_known")
    )


def approx_active_listings_by_host(enriched: DataFrame) -> DataFrame:
    """Estimated distinct booked listings per host."""
    return distinct_estimate(enriched, ["host_id"], "listing_id", "active_listings_approx")


def approx_distinct_guests_by_city_month(enriched: DataFrame) -> DataFrame:
    """Bookings and estimated distinct guests per city and check-in month.

    The estimate is capped by the exact number of bookings with a guest, which bounds the
    distinct count from above.
    """
    keyed = enriched.select("city", month_key("check_in").alias("booking_month"), "guest_id")
    counted = distinct_estimate(
        keyed, ["city", "booking_month"], "guest_id", "__approx",
        also=[F.count(F.lit(1)).alias("bookings"), F.count("guest_id").alias("__with_guest")],
    )
    return counted.select(
        "city", "booking_month", "bookings",
        F.least(F.col("__approx"), F.col("__with_guest")).cast("bigint").alias("guests_approx"),
    )


def revenue_by_room_type(mart_revenue: DataFrame) -> DataFrame:
    """Bookings, cancellations and revenue summed per room type and check-in month."""
    sums = mart_revenue.groupBy("room_type", "booking_month").agg(
        F.sum("total_bookings").cast("bigint").alias("total_bookings"),
        F.sum("cancelled_bookings").cast("bigint").alias("cancelled_bookings"),
        F.sum("total_revenue_usd").cast("decimal(38,2)").alias("total_revenue_usd"),
    )
    rate = percent("cancelled_bookings", "total_bookings").cast("decimal(20,2)")
    return sums.withColumn("cancellation_rate_pct", rate)


def booking_lead_time(bookings: DataFrame, listings: DataFrame) -> DataFrame:
    """Days from creation to check-in per city and check-in month, for every booking status.

    The median is exact: it is taken from a count per number of days, which stays small.
    """
    lead = F.date_diff("check_in", F.col("created_at").cast("date"))
    dated = bookings.select("listing_id", month_key("check_in").alias("booking_month"), lead.alias("lead"))
    return enrich(dated, listings, "listing_id", ["city"]).groupBy("city", "booking_month").agg(
        F.count(F.lit(1)).alias("total_bookings"),
        F.avg("lead").alias("avg_lead_days"),
        F.percentile("lead", 0.5).alias("median_lead_days"),
    )


def monthly_occupied_nights(bookings: DataFrame, tasks: int | None = None) -> DataFrame:
    """Nights each listing is occupied per calendar month, and nights that are booked twice.

    A stay covers the nights from check-in up to, but not including, check-out.  Stays are shuffled
    once, cut at the months' ends and before they become single nights; ``tasks`` says over how many
    tasks (see ``tasks_for``), by default as many as the session shuffles to.
    """
    stays = bookings.where((F.col("booking_status") != "cancelled") & (F.col("check_in") < F.col("check_out")))
    last = F.date_sub("check_out", 1)
    first_days = F.sequence(F.trunc("check_in", "month"), last, F.expr("interval 1 month"))
    parts = stays.select("listing_id", "check_in", last.alias("last"), F.explode(first_days).alias("first_day")).select(
        "listing_id", month_key("first_day").alias("month"),
        F.greatest("check_in", "first_day").alias("first"), F.least("last", F.last_day("first_day")).alias("last"),
    )
    by_month = ["listing_id", "month"]
    parts = parts.repartition(tasks, *by_month) if tasks else parts.repartition(*by_month)
    nights = parts.select(*by_month, F.explode(F.sequence("first", "last")).alias("night"))
    booked = nights.groupBy(*by_month, "night").agg(F.count(F.lit(1)).alias("times"))
    months = booked.groupBy(*by_month).agg(
        F.sum("times").alias("booked_nights"),
        F.count(F.lit(1)).alias("occupied_nights"),
        F.count_if(F.col("times") > 1).alias("double_booked_nights"),
        F.max(F.dayofmonth(F.last_day("night"))).cast("bigint").alias("days"),
    )
    return months.select(
        "listing_id", "month", "booked_nights", "occupied_nights", "double_booked_nights",
        percent("occupied_nights", "days").cast("decimal(20,2)").alias("occupied_pct"),
    )


def revenue_reconciliation(bookings: DataFrame, listings: DataFrame, hosts: DataFrame) -> DataFrame:
    """Where the revenue mart and the host mart differ: by status and by missing listing or host.

    The revenue mart leaves out cancelled bookings and unknown listings, the host mart only
    unknown hosts.  Bookings are added up per listing and host before they meet either table.
    """
    price = F.coalesce(F.sum("total_price_usd"), F.lit(0)).cast("decimal(20,2)")
    sums = bookings.groupBy("booking_status", "listing_id", "host_id").agg(
        F.count(F.lit(1)).alias("bookings"), price.alias("total_price_usd")
    )
    known = enrich(sums, listings.select("listing_id", F.lit(True).alias("_listing")), "listing_id", ["_listing"])
    known = enrich(known, hosts.select("host_id", F.lit(True).alias("_host")), "host_id", ["_host"])
    known = known.withColumn("listing_known", F.coalesce("_listing", F.lit(False))).withColumn("host_known", F.coalesce("_host", F.lit(False)))
    in_revenue = F.col("listing_known") & (F.col("booking_status") != "cancelled")

    def part(condition) -> Column:
        return F.sum(F.when(condition, F.col("total_price_usd")).otherwise(0)).cast("decimal(20,2)")

    return known.groupBy("booking_status", "listing_known", "host_known").agg(
        F.sum("bookings").alias("bookings"), part(F.lit(True)).alias("total_price_usd"),
        part(in_revenue).alias("revenue_mart_usd"), part(F.col("host_known")).alias("host_mart_usd"),
    )


# DuckDB reference SQL over the raw tables (see stayflow.plans.sql_text).
def _report_sql(select: str) -> str:
    from stayflow.plans.sql_text import hundredths, rhu, with_models

    return with_models(select.replace("{rate}", hundredths(
        rhu("sum(cancelled_bookings) * 10000", "sum(total_bookings)"), "DECIMAL(20,2)"
    )))


LISTINGS_BY_REVENUE_SQL = _report_sql(
    "SELECT city, room_type, total_revenue_usd, occupancy_rate FROM mart_listings "
    "ORDER BY total_revenue_usd DESC NULLS LAST"
)
MONTHLY_REVENUE_TREND_SQL = _report_sql(
    "SELECT booking_month, city, total_revenue_usd, cancellation_rate_pct FROM mart_revenue "
    "ORDER BY booking_month ASC NULLS LAST, total_revenue_usd DESC NULLS LAST"
)
SUPERHOST_COMPARISON_SQL = _report_sql(
    "SELECT is_superhost, avg(CAST(avg_rating AS DOUBLE)) AS avg_rating, "
    "avg(CAST(total_revenue_usd AS DOUBLE)) AS avg_total_revenue_usd, count(*) AS host_count "
    "FROM mart_host_performance GROUP BY is_superhost"
)
REVENUE_BY_CITY_SQL = _report_sql(
    "SELECT country, city, CAST(sum(total_revenue_usd) AS DECIMAL(38,2)) AS total_revenue_usd, "
    "CAST(sum(total_bookings) AS BIGINT) AS total_bookings FROM mart_revenue GROUP BY country, city"
)
HOST_TIER_SUMMARY_SQL = _report_sql(
    "SELECT performance_tier, count(*) AS host_count, CAST(sum(total_bookings) AS BIGINT) AS total_bookings, "
    "CAST(sum(total_revenue_usd) AS DECIMAL(38,2)) AS total_revenue_usd FROM mart_host_performance "
    "GROUP BY performance_tier"
)
REVENUE_BY_MONTH_SQL = _report_sql(
    "SELECT booking_month, CAST(sum(total_bookings) AS BIGINT) AS total_bookings, "
    "CAST(sum(cancelled_bookings) AS BIGINT) AS cancelled_bookings, "
    "CAST(sum(total_revenue_usd) AS DECIMAL(38,2)) AS total_revenue_usd FROM mart_revenue GROUP BY booking_month"
)
CANCELLATION_BY_CITY_SQL = _report_sql(
    "SELECT country, city, CAST(sum(total_bookings) AS BIGINT) AS total_bookings, "
    "CAST(sum(cancelled_bookings) AS BIGINT) AS cancelled_bookings, {rate} AS cancellation_rate_pct "
    "FROM mart_revenue GROUP BY country, city"
)
ORPHAN_REVIEWS_SQL = _report_sql(
    "SELECT r.review_id, r.booking_id, r.listing_id, "
    "coalesce(r.listing_id IN (SELECT listing_id FROM cur_listings), false) AS listing_known FROM cur_reviews r "
    "WHERE r.booking_id IS NULL OR r.booking_id NOT IN (SELECT booking_id FROM int_bookings_enriched)"
)
REVENUE_BY_ROOM_TYPE_SQL = _report_sql(
    "SELECT room_type, booking_month, CAST(sum(total_bookings) AS BIGINT) AS total_bookings, "
    "CAST(sum(cancelled_bookings) AS BIGINT) AS cancelled_bookings, "
    "CAST(sum(total_revenue_usd) AS DECIMAL(38,2)) AS total_revenue_usd, {rate} AS cancellation_rate_pct "
    "FROM mart_revenue GROUP BY room_type, booking_month"
)
BOOKING_LEAD_TIME_SQL = _report_sql(
    "SELECT l.city, strftime(b.check_in, '%Y-%m') AS booking_month, count(*) AS total_bookings, "
    "avg(date_diff('day', CAST(b.created_at AS DATE), b.check_in)) AS avg_lead_days, "
    "CAST(median(date_diff('day', CAST(b.created_at AS DATE), b.check_in)) AS DOUBLE) AS median_lead_days "
    "FROM cur_bookings b LEFT JOIN cur_listings l ON b.listing_id = l.listing_id GROUP BY ALL"
)
MONTHLY_OCCUPIED_NIGHTS_SQL = _report_sql(
    "SELECT listing_id, strftime(night, '%Y-%m') AS month, CAST(sum(times) AS BIGINT) AS booked_nights, "
    "count(*) AS occupied_nights, count(*) FILTER (times > 1) AS double_booked_nights, "
    "round(CAST(count(*) * 100 AS DECIMAL(18,6)) / max(day(last_day(night))), 2) AS occupied_pct FROM ("
    "SELECT listing_id, night, count(*) AS times FROM ("
    "SELECT listing_id, CAST(unnest(generate_series(check_in, check_out - 1, INTERVAL 1 DAY)) AS DATE) AS night "
    "FROM cur_bookings WHERE booking_status <> 'cancelled' AND check_in < check_out) GROUP BY ALL) "
    "GROUP BY listing_id, strftime(night, '%Y-%m')"
)
REVENUE_RECONCILIATION_SQL = _report_sql(
    "SELECT booking_status, listing_known, host_known, count(*) AS bookings, coalesce(sum(total_price_usd), 0) AS total_price_usd, "
    "coalesce(sum(total_price_usd) FILTER (listing_known AND booking_status <> 'cancelled'), 0) AS revenue_mart_usd, "
    "coalesce(sum(total_price_usd) FILTER (host_known), 0) AS host_mart_usd FROM ("
    "SELECT *, coalesce(listing_id IN (SELECT listing_id FROM cur_listings), false) AS listing_known, "
    "coalesce(host_id IN (SELECT host_id FROM cur_hosts), false) AS host_known FROM cur_bookings) GROUP BY ALL"
)


CITY_SCORECARD_SQL = _report_sql(
    "SELECT country, city, CAST(sum(l) AS BIGINT) AS listings, CAST(sum(h) AS BIGINT) AS hosts, CAST(sum(s) AS BIGINT) AS superhosts, "
    "CAST(sum(b) AS BIGINT) AS total_bookings, CAST(sum(c) AS BIGINT) AS cancelled_bookings, CAST(sum(r) AS DECIMAL(38,2)) AS total_revenue_usd, "
    "round(CAST(sum(c) AS DECIMAL(18,0)) * 100 / nullif(sum(b), 0), 2) AS cancellation_rate_pct FROM ("
    "SELECT country, city, 1 AS l, 0 AS h, 0 AS s, 0 AS b, 0 AS c, 0 AS r FROM mart_listings "
    "UNION ALL SELECT country, city, 0, 1, CASE WHEN is_superhost THEN 1 ELSE 0 END, 0, 0, 0 FROM mart_host_performance "
    "UNION ALL SELECT country, city, 0, 0, 0, total_bookings, cancelled_bookings, total_revenue_usd FROM mart_revenue) GROUP BY country, city"
)
