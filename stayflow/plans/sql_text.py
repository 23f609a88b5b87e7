"""DuckDB reference SQL for the rental models, written independently of the Spark plans.

These queries read the raw tables as views named ``raw_hosts``, ``raw_listings``,
``raw_bookings`` and ``raw_reviews``.  They restate every rule in plain SQL: strict text
parsing, newest delivery per key by ordering, exact half-up rounding in integer
arithmetic on hundredths.  Tests run them in DuckDB and compare with the Spark results.
"""

from __future__ import annotations

from stayflow.sources.schemas import BOOKINGS, HOSTS, LISTINGS, REVIEWS

DECIMAL_TEXT = "[+-]?[0-9]+([.][0-9]+)?"
ISO_DATE_TEXT = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def dec(c: str, p: int, s: int) -> str:
    return f"(CASE WHEN regexp_full_match(trim({c}), '{DECIMAL_TEXT}') THEN TRY_CAST(trim({c}) AS DECIMAL({p},{s})) END)"


def whole(c: str) -> str:
    return f"TRY_CAST({dec(c, 38, 0)} AS BIGINT)"


def day(c: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({c}), '{ISO_DATE_TEXT}') THEN TRY_CAST(trim({c}) AS DATE) END)"


def initcap(c: str) -> str:
    return (
        f"array_to_string(list_transform(string_split(lower(trim({c})), ' '), "
        f"lambda w: upper(left(w, 1)) || substr(w, 2)), ' ')"
    )


def flag(c: str) -> str:
    return f"coalesce(lower({c}) = 'true', false)"


def rhu(n: str, d: str) -> str:
    """Integer ``n / d`` rounded half away from zero; NULL when ``d`` is 0 or NULL."""
    return (
        f"(CASE WHEN ({d}) = 0 THEN NULL ELSE "
        f"sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))) END)"
    )


def hundredths(q: str, t: str) -> str:
    """Whole hundredths ``q`` as an exact ``DECIMAL`` of type ``t``."""
    return f"CAST(CAST({q} AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS {t})"


def latest(table: str, key: str, columns: list[str]) -> str:
    rest = [c for c in columns if c not in (key, "ingestion_date")]
    order = ", ".join(["ingestion_date DESC", *[f"{c} DESC NULLS LAST" for c in rest]])
    cols = ", ".join(columns)
    return (
        f"SELECT {cols} FROM (SELECT {cols}, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS __rn "
        f"FROM {table} WHERE {key} IS NOT NULL) WHERE __rn = 1"
    )


def staged_listings(src: str) -> str:
    return (
        "SELECT listing_id, host_id, trim(neighbourhood) AS neighbourhood, trim(city) AS city, "
        "trim(country) AS country, trim(room_type) AS room_type, "
        f"{dec('price_usd', 10, 2)} AS price_usd, {whole('min_nights')} AS min_nights, "
        f"{whole('max_nights')} AS max_nights, {whole('availability_365')} AS availability_365, "
        f"{dec('rating', 4, 2)} AS rating, {whole('review_count')} AS review_count, "
        f"{day('created_at')} AS created_at, {day('ingestion_date')} AS ingestion_date "
        f"FROM {src} WHERE listing_id IS NOT NULL AND host_id IS NOT NULL"
    )


def staged_bookings(src: str) -> str:
    return (
        "SELECT booking_id, listing_id, guest_id, host_id, "
        f"{day('check_in')} AS check_in, {day('check_out')} AS check_out, {whole('nights')} AS nights, "
        f"{dec('total_price_usd', 10, 2)} AS total_price_usd, lower(trim(booking_status)) AS booking_status, "
        f"lower(trim(payment_method)) AS payment_method, {day('created_at')} AS created_at, "
        f"{day('ingestion_date')} AS ingestion_date "
        f"FROM {src} WHERE booking_id IS NOT NULL AND listing_id IS NOT NULL"
    )


def staged_reviews(src: str) -> str:
    subs = " + ".join(dec(c, 3, 1) for c in ("cleanliness", "communication", "location", "value"))
    tenths = f"CAST(({subs}) * 10 AS BIGINT)"
    return (
        "SELECT review_id, booking_id, listing_id, reviewer_id, "
        + ", ".join(f"{dec(c, 3, 1)} AS {c}" for c in ("rating", "cleanliness", "communication", "location", "value"))
        + f", CAST({rhu(tenths + ' * 10', '4')} AS DOUBLE) / 100 AS avg_sub_rating, "
        f"trim(review_text) AS review_text, {day('reviewed_at')} AS reviewed_at, "
        f"{day('ingestion_date')} AS ingestion_date FROM {src} WHERE review_id IS NOT NULL"
    )


def staged_hosts(src: str) -> str:
    return (
        f"SELECT host_id, {initcap('host_name')} AS host_name, lower(trim(host_email)) AS host_email, "
        f"{day('host_since')} AS host_since, trim(city) AS city, trim(country) AS country, "
        f"{flag('superhost')} AS is_superhost, {whole('total_listings')} AS total_listings, "
        f"{dec('response_rate', 5, 2)} AS response_rate, {dec('acceptance_rate', 5, 2)} AS acceptance_rate, "
        f"{flag('identity_verified')} AS is_identity_verified, {day('ingestion_date')} AS ingestion_date "
        f"FROM {src} WHERE host_id IS NOT NULL"
    )


ENRICHED_SELECT = (
    "SELECT b.booking_id, b.listing_id, b.guest_id, b.host_id, h.host_name, h.is_superhost, l.city, "
    "l.neighbourhood, l.room_type, l.price_usd AS listing_price_usd, b.check_in, b.check_out, b.nights, "
    "b.total_price_usd, b.booking_status, b.payment_method, b.ingestion_date "
    "FROM {bookings} b LEFT JOIN {listings} l ON b.listing_id = l.listing_id "
    "LEFT JOIN {hosts} h ON b.host_id = h.host_id"
)

LISTING_METRICS_SELECT = (
    "SELECT l.listing_id, l.host_id, l.neighbourhood, l.city, l.country, l.room_type, l.price_usd, "
    "l.min_nights, l.max_nights, l.availability_365, "
    "CAST(coalesce(bm.n, 0) AS BIGINT) AS total_bookings, "
    "CAST(coalesce(bm.rev, 0) AS DECIMAL(20,2)) AS total_revenue_usd, coalesce(bm.mean, 0) AS avg_booking_value, "
    "CAST(coalesce(rm.n, 0) AS BIGINT) AS total_reviews, coalesce(rm.r, CAST(l.rating AS DOUBLE)) AS avg_rating, "
    "coalesce(rm.c, 0) AS avg_cleanliness, coalesce(rm.m, 0) AS avg_communication, "
    "coalesce(rm.lo, 0) AS avg_location, coalesce(rm.v, 0) AS avg_value, l.ingestion_date "
    "FROM {listings} l "
    "LEFT JOIN (SELECT listing_id, count(booking_id) AS n, sum(total_price_usd) AS rev, "
    "avg(CAST(total_price_usd AS DOUBLE)) AS mean FROM {bookings} WHERE booking_status != 'cancelled' "
    "GROUP BY listing_id) bm ON l.listing_id = bm.listing_id "
    "LEFT JOIN (SELECT listing_id, count(review_id) AS n, avg(CAST(rating AS DOUBLE)) AS r, "
    "avg(CAST(cleanliness AS DOUBLE)) AS c, avg(CAST(communication AS DOUBLE)) AS m, "
    "avg(CAST(location AS DOUBLE)) AS lo, avg(CAST(value AS DOUBLE)) AS v FROM {reviews} "
    "GROUP BY listing_id) rm ON l.listing_id = rm.listing_id"
)


def rental_ctes(suffix: str = "", cut: str | None = None) -> str:
    """CTEs for one build: raw (optionally cut at a date), staging, current rows, keyed models.

    Names: ``r_x{s}`` (raw), ``latest_x{s}``, ``stg_x{s}``, ``cur_x{s}``,
    ``int_bookings_enriched{s}``, ``int_listings_with_metrics{s}``.
    """
    s = suffix
    parts = []
    for ent in (HOSTS, LISTINGS, BOOKINGS, REVIEWS):
        name = ent.name
        where = f" WHERE ingestion_date <= '{cut}'" if cut else ""
        parts.append(f"r_{name}{s} AS (SELECT * FROM {ent.table}{where})")
        parts.append(f"latest_{name}{s} AS ({latest(f'r_{name}{s}', ent.key, ent.raw_columns)})")
    stagers = {"hosts": staged_hosts, "listings": staged_listings, "bookings": staged_bookings, "reviews": staged_reviews}
    for name, stage in stagers.items():
        parts.append(f"stg_{name}{s} AS ({stage(f'r_{name}{s}')})")
        parts.append(f"cur_{name}{s} AS ({stage(f'latest_{name}{s}')})")
    parts.append(
        f"int_bookings_enriched{s} AS ("
        + ENRICHED_SELECT.format(bookings=f"cur_bookings{s}", listings=f"cur_listings{s}", hosts=f"cur_hosts{s}")
        + ")"
    )
    parts.append(
        f"int_listings_with_metrics{s} AS ("
        + LISTING_METRICS_SELECT.format(listings=f"cur_listings{s}", bookings=f"cur_bookings{s}", reviews=f"cur_reviews{s}")
        + ")"
    )
    return ",\n".join(parts)


def mart_ctes() -> str:
    """Marts over the full build (after ``rental_ctes()``)."""
    occupancy = (
        f"CASE WHEN m.availability_365 = 0 OR m.availability_365 IS NULL THEN NULL ELSE "
        f"{hundredths(rhu('m.total_bookings * 10000', 'm.availability_365'), 'DECIMAL(20,2)')} END"
    )
    live = "e.booking_status != 'cancelled'"
    cents = f"sum(CASE WHEN {live} THEN CAST(e.total_price_usd * 100 AS HUGEINT) END)"
    priced = f"count(CASE WHEN {live} THEN e.total_price_usd END)"
    cancelled = "count(CASE WHEN e.booking_status = 'cancelled' THEN 1 END)"
    mart_listings = (
        "mart_listings AS (SELECT m.*, h.host_name, h.is_superhost, h.response_rate, h.acceptance_rate, "
        f"h.host_since, {occupancy} AS occupancy_rate FROM int_listings_with_metrics m "
        "LEFT JOIN cur_hosts h ON m.host_id = h.host_id)"
    )
    mart_revenue = (
        "mart_revenue AS (SELECT e.city, l.country, e.room_type, strftime(e.check_in, '%Y-%m') AS booking_month, "
        "CAST(count(e.booking_id) AS BIGINT) AS total_bookings, "
        "CAST(count(CASE WHEN e.booking_status = 'confirmed' THEN 1 END) AS BIGINT) AS confirmed_bookings, "
        f"CAST({cancelled} AS BIGINT) AS cancelled_bookings, "
        "CAST(count(CASE WHEN e.booking_status = 'completed' THEN 1 END) AS BIGINT) AS completed_bookings, "
        f"CAST(coalesce(sum(CASE WHEN {live} THEN e.total_price_usd END), 0) AS DECIMAL(20,2)) AS total_revenue_usd, "
        f"{hundredths(rhu(cents, priced), 'DECIMAL(14,2)')} AS avg_booking_value, "
        f"{hundredths(rhu(cancelled + ' * 10000', 'count(e.booking_id)'), 'DECIMAL(20,2)')} AS cancellation_rate_pct "
        "FROM int_bookings_enriched e JOIN cur_listings l ON e.listing_id = l.listing_id "
        "GROUP BY e.city, l.country, e.room_type, strftime(e.check_in, '%Y-%m'))"
    )
    ratings = ("rating", "cleanliness", "communication", "location", "value")
    review_sums = ", ".join(
        f"sum(CAST(r.{c} * 10 AS HUGEINT)) AS s_{c}, count(r.{c}) AS n_{c}" for c in ratings
    )
    review_means = ", ".join(
        f"coalesce({hundredths(rhu(f'rm.s_{c} * 10', f'rm.n_{c}'), 'DECIMAL(14,2)')}, CAST(0 AS DECIMAL(14,2))) AS avg_{c}"
        for c in ratings
    )
    tier_rating = f"coalesce({hundredths(rhu('rm.s_rating * 10', 'rm.n_rating'), 'DECIMAL(14,2)')}, 0)"
    mart_hosts = (
        "mart_host_performance AS (SELECT h.host_id, h.host_name, h.host_email, h.city, h.country, h.is_superhost, "
        "h.host_since, h.total_listings, h.response_rate, h.acceptance_rate, h.is_identity_verified, "
        "CAST(coalesce(bm.n, 0) AS BIGINT) AS total_bookings, CAST(coalesce(bm.al, 0) AS BIGINT) AS active_listings, "
        "CAST(coalesce(bm.rev, 0) AS DECIMAL(20,2)) AS total_revenue_usd, coalesce(bm.mean, 0) AS avg_booking_value, "
        "CAST(coalesce(bm.c, 0) AS BIGINT) AS cancelled_bookings, "
        f"coalesce({hundredths(rhu('bm.c * 10000', 'bm.n'), 'DECIMAL(20,2)')}, CAST(0 AS DECIMAL(20,2))) "
        "AS cancellation_rate_pct, "
        f"CAST(coalesce(rm.n, 0) AS BIGINT) AS total_reviews, {review_means}, "
        f"CASE WHEN {tier_rating} >= 4.8 AND h.is_superhost THEN 'Elite' "
        f"WHEN {tier_rating} >= 4.5 THEN 'Top rated' WHEN {tier_rating} >= 4.0 THEN 'Good' "
        f"WHEN {tier_rating} > 0 THEN 'Needs improvement' ELSE 'No reviews yet' END AS performance_tier "
        "FROM cur_hosts h "
        "LEFT JOIN (SELECT host_id, count(booking_id) AS n, count(DISTINCT listing_id) AS al, "
        "sum(total_price_usd) AS rev, avg(CAST(total_price_usd AS DOUBLE)) AS mean, "
        "count(CASE WHEN booking_status = 'cancelled' THEN 1 END) AS c FROM int_bookings_enriched "
        "GROUP BY host_id) bm ON h.host_id = bm.host_id "
        f"LEFT JOIN (SELECT b.host_id, count(r.review_id) AS n, {review_sums} FROM cur_reviews r "
        "JOIN int_bookings_enriched b ON r.booking_id = b.booking_id GROUP BY b.host_id) rm "
        "ON h.host_id = rm.host_id)"
    )
    return ",\n".join([mart_listings, mart_revenue, mart_hosts])


def with_models(select: str) -> str:
    """A query over the full build and the marts."""
    return f"WITH {rental_ctes()},\n{mart_ctes()}\n{select}"


def snapshot_cte(name: str, table: str, key: str, columns: list[str], tracked: list[str]) -> str:
    """History after one run per delivery date: a version opens when a tracked value differs
    from the key's previous source row."""
    rest = [c for c in columns if c not in (key, "ingestion_date")]
    order = ", ".join(f"{c} DESC NULLS LAST" for c in rest)
    cols = ", ".join(columns)
    changed = " OR ".join(
        f"{c} IS DISTINCT FROM lag({c}) OVER (PARTITION BY {key} ORDER BY ingestion_date)" for c in tracked
    )
    first = f"row_number() OVER (PARTITION BY {key} ORDER BY ingestion_date) = 1"
    return (
        f"{name}_src AS (SELECT {cols} FROM (SELECT {cols}, row_number() OVER "
        f"(PARTITION BY {key}, ingestion_date ORDER BY {order}) AS __rn FROM {table} WHERE {key} IS NOT NULL) "
        f"WHERE __rn = 1),\n"
        f"{name}_open AS (SELECT {cols} FROM (SELECT {cols}, ({first}) OR ({changed}) AS __opens FROM {name}_src) "
        f"WHERE __opens),\n"
        f"{name} AS (SELECT {cols}, CAST(CAST(ingestion_date AS DATE) AS TIMESTAMP) AS dbt_valid_from, "
        f"lead(CAST(CAST(ingestion_date AS DATE) AS TIMESTAMP)) OVER (PARTITION BY {key} ORDER BY ingestion_date) "
        f"AS dbt_valid_to FROM {name}_open)"
    )


SNAP_LISTINGS_CTE = snapshot_cte(
    "snap_listings", "raw_listings", "listing_id",
    [c for c in LISTINGS.raw_columns if c != "created_at"],
    ["price_usd", "room_type", "availability_365", "rating"],
)
SNAP_HOSTS_CTE = snapshot_cte(
    "snap_hosts", "raw_hosts", "host_id", HOSTS.raw_columns,
    ["superhost", "response_rate", "acceptance_rate", "total_listings"],
)
