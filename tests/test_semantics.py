"""Edge cases of the rental models on small tables built here."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from stayflow.functions.parse import parse_flag, proper_name, safe_date, safe_decimal, safe_integer
from stayflow.plans import checks, intermediate, marts, staging
from stayflow.sources.schemas import REVIEWS
from tests.rows import booking, bronze, host, listing, raw, review


def _one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_text_parsing(spark):
    vals = ["12.345", " 7 ", "1,250.00", "n/a", "", "1e3", "-0.005", "2.5", "99999999999", None, "+3.10", "5."]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = df.select(
        "v", safe_decimal("v", 10, 2).alias("d"), safe_integer("v").alias("i")
    ).collect()
    by = {r["v"]: (r["d"], r["i"]) for r in got}
    assert by["12.345"] == (Decimal("12.35"), 12)
    assert by[" 7 "] == (Decimal("7.00"), 7)
    assert by["2.5"] == (Decimal("2.50"), 3)
    assert by["-0.005"] == (Decimal("-0.01"), 0)
    assert by["+3.10"] == (Decimal("3.10"), 3)
    for bad in ("1,250.00", "n/a", "", "1e3", "5."):
        assert by[bad] == (None, None), bad
    assert by["99999999999"][0] is None
    dates = spark.createDataFrame([(v,) for v in ["2024-02-29", " 2024-03-01 ", "2020-02-30", "2024-3-1", "2024"]], "v string")
    got = {r["v"]: r["d"] for r in dates.select("v", safe_date("v").alias("d")).collect()}
    assert str(got["2024-02-29"]) == "2024-02-29" and str(got[" 2024-03-01 "]) == "2024-03-01"
    assert got["2020-02-30"] is None and got["2024-3-1"] is None and got["2024"] is None


def test_flags_and_names(spark):
    df = spark.createDataFrame([("TRUE",), (" true",), ("yes",), (None,), ("True",)], "v string")
    assert [r[0] for r in df.select(parse_flag("v")).collect()] == [True, False, False, False, True]
    names = spark.createDataFrame([("  o'malvey MARY-jane ",)], "v string").select(proper_name("v")).first()[0]
    assert names == "O'malvey Mary-jane"


def test_sub_rating_mean_is_exact(spark):
    rows = [review("R1", cleanliness="4.1", communication="4.2", location="4.3", value="4.3"),
            review("R2", value=None)]
    got = {r["review_id"]: r["avg_sub_rating"] for r in staging.stg_reviews(raw(spark, REVIEWS, rows)).collect()}
    assert got == {"R1": 4.23, "R2": None}


def test_status_rules_across_listing_revenue_and_host_marts(spark):
    """confirmed 100, pending 50, cancelled 200, NULL status 30 on one listing and month."""
    b = bronze(
        spark,
        hosts=[host("H1")],
        listings=[listing("L1")],
        bookings=[
            booking("B1", total_price_usd="100.00"),
            booking("B2", total_price_usd="50.00", booking_status="pending"),
            booking("B3", total_price_usd="200.00", booking_status="cancelled"),
            booking("B4", total_price_usd="30.00", booking_status=None),
        ],
    )
    m6 = _one(intermediate.int_listings_with_metrics(b))
    assert (m6["total_bookings"], m6["total_revenue_usd"], m6["avg_booking_value"]) == (2, Decimal("150.00"), 75.0)
    m8 = _one(marts.mart_revenue(intermediate.int_bookings_enriched(b), b.current.listings))
    assert (m8["total_bookings"], m8["total_revenue_usd"], m8["avg_booking_value"], m8["cancellation_rate_pct"]) == (
        4, Decimal("150.00"), Decimal("75.00"), Decimal("25.00"))
    m9 = _one(marts.mart_host_performance(b.current.hosts, intermediate.int_bookings_enriched(b), b.current.reviews))
    assert (m9["total_bookings"], m9["total_revenue_usd"], m9["avg_booking_value"], m9["cancellation_rate_pct"]) == (
        4, Decimal("380.00"), 95.0, Decimal("25.00"))


def test_occupancy_counts_bookings_per_available_day(spark):
    b = bronze(
        spark,
        listings=[listing("L3", availability_365="3"), listing("L1", availability_365="1"),
                  listing("L0", availability_365="0")],
        bookings=[booking(f"{k}{i}", listing_id=k) for k in ("L3", "L1", "L0") for i in (1, 2)],
    )
    got = {r["listing_id"]: r["occupancy_rate"] for r in
           marts.mart_listings(intermediate.int_listings_with_metrics(b), b.current.hosts).collect()}
    assert got == {"L3": Decimal("66.67"), "L1": Decimal("200.00"), "L0": None}


def test_rounded_rating_drives_the_tier(spark):
    """159 fives and 41 fours: mean 4.795 rounds to 4.80."""
    bookings = [booking(f"B{i}", host_id=h) for h in ("HS", "HN") for i in range(200)]
    bookings = [dict(b, booking_id=f"{b['host_id']}-{b['booking_id']}") for b in bookings]
    reviews = [review(f"{b['booking_id']}-r", booking_id=b["booking_id"], rating="5" if i % 200 < 159 else "4")
               for i, b in enumerate(bookings)]
    b = bronze(spark, hosts=[host("HS"), host("HN", superhost="false")], listings=[listing("L1")],
               bookings=bookings, reviews=reviews)
    got = {r["host_id"]: (r["avg_rating"], r["performance_tier"]) for r in
           marts.mart_host_performance(b.current.hosts, intermediate.int_bookings_enriched(b), b.current.reviews).collect()}
    assert got == {"HS": (Decimal("4.80"), "Elite"), "HN": (Decimal("4.80"), "Top rated")}


def test_unreviewed_listing_and_host(spark):
    b = bronze(spark, hosts=[host("H1")], listings=[listing("L1", rating="4.25")])
    m6 = _one(intermediate.int_listings_with_metrics(b))
    assert (m6["avg_rating"], m6["avg_cleanliness"], m6["total_reviews"]) == (4.25, 0.0, 0)
    m9 = _one(marts.mart_host_performance(b.current.hosts, intermediate.int_bookings_enriched(b), b.current.reviews))
    assert (m9["avg_rating"], m9["performance_tier"]) == (Decimal("0.00"), "No reviews yet")


def test_orphan_booking_kept_in_enriched_and_host_mart_not_in_revenue(spark):
    b = bronze(spark, hosts=[host("H1")], listings=[listing("L1")],
               bookings=[booking("B1"), booking("B2", listing_id="LX")])
    enriched = intermediate.int_bookings_enriched(b)
    orphan = enriched.where("booking_id = 'B2'").first()
    assert orphan["city"] is None
    assert _one(marts.mart_revenue(enriched, b.current.listings))["total_bookings"] == 1
    assert _one(marts.mart_host_performance(b.current.hosts, enriched, b.current.reviews))["total_bookings"] == 2
    rel = checks.Relations.of(b)
    assert [r["booking_id"] for r in checks.assertion(rel, "assert_no_orphan_bookings").collect()] == ["B2"]


def test_all_cancelled_group(spark):
    b = bronze(spark, listings=[listing("L1")], bookings=[booking("B1", booking_status="cancelled")])
    row = _one(marts.mart_revenue(intermediate.int_bookings_enriched(b), b.current.listings))
    assert (row["total_revenue_usd"], row["avg_booking_value"], row["cancellation_rate_pct"]) == (
        Decimal("0.00"), None, Decimal("100.00"))


def test_rating_checks_disagree_on_half_stars(spark):
    b = bronze(spark, reviews=[review("R1", rating="4.5"), review("R2", cleanliness="7")])
    rel = checks.Relations.of(b)
    accepted = checks.accepted_values_report(rel).where("table_name = 'stg_reviews'").collect()
    assert [(r["value"], r["occurrences"]) for r in accepted] == [("4.5", 1)]
    assert [r["review_id"] for r in checks.assertion(rel, "assert_valid_rating_range").collect()] == ["R2"]


def test_positive_revenue_follows_its_predicate(spark):
    b = bronze(spark, listings=[listing("L1")], bookings=[
        booking("B1", booking_status="pending", total_price_usd="0"),
        booking("B2", booking_status="cancelled", total_price_usd="0"),
        booking("B3", booking_status="confirmed", total_price_usd=None),
        booking("B4", booking_status=None, total_price_usd="-1"),
    ])
    got = checks.assertion(checks.Relations.of(b), "assert_positive_revenue").collect()
    assert [r["booking_id"] for r in got] == ["B1"]


def test_newest_delivery_wins_and_ties_break_on_text(spark):
    b = bronze(spark, listings=[
        listing("L1", price_usd="100.00", ingestion_date="2024-01-01"),
        listing("L1", price_usd="120.00", ingestion_date="2024-02-01"),
        listing("L2", city="Alpha", ingestion_date="2024-01-01"),
        listing("L2", city="Beta", ingestion_date="2024-01-01"),
        listing("L2", city=None, ingestion_date="2024-01-01"),
        listing(None, ingestion_date="2024-03-01"),
    ])
    got = {r["listing_id"]: r for r in b.current.latest_listings.collect()}
    assert set(got) == {"L1", "L2"}
    assert got["L1"]["price_usd"] == "120.00" and got["L2"]["city"] == "Beta"
    assert staging.stg_listings(b.listings).count() == 5


def test_quality_report_has_58_checks_and_gate_ignores_raw_repeats(spark):
    b = bronze(spark, hosts=[host("H1"), host("H1", ingestion_date="2024-02-01")], listings=[listing("L1")],
               bookings=[booking("B1")], reviews=[review("R1", booking_id="B1")])
    report = checks.quality_report(checks.Relations.of(b))
    assert report.count() == 58
    failed = {(r["table_name"], r["check_name"]) for r in report.where(~F.col("passed")).collect()}
    assert ("raw_hosts", "unique") in failed
    gate = _one(checks.quality_gate(report))
    assert gate["checks_run"] == 58 and gate["checks_failed"] >= 1


def test_a_line_break_makes_text_no_number_and_no_date(spark):
    df = spark.createDataFrame([("12\n", "2024-01-02\n"), ("12", "2024-01-02")], "n string, d string")
    typed = df.select(safe_decimal("n", 10, 2), safe_integer("n"), safe_date("d")).collect()
    assert tuple(typed[0]) == (None, None, None) and None not in tuple(typed[1])
