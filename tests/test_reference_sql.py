"""Every query that can be stated in SQL, against its DuckDB reference over the same tables."""

from __future__ import annotations

import pytest

from stayflow.jobs import history, models
from stayflow.plans import  checks, reports, snapshots
from stayflow.streaming import booking_checks
from tests.frames import assert_same_rows, duck, duck_rows, spark_rows
# Ranked reports: their sort columns have to come in the same order (ties may not).
RANKED = {"listings_by_revenue": ["total_revenue_usd"], "monthly_revenue_trend": ["booking_month", "total_revenue_usd"]}


def test_price_history_is_ordered(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    listing = duck(data_dir).execute("SELECT listing_id FROM raw_listings GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1").fetchone()[0]
    sql = snapshots.LISTING_PRICE_HISTORY_SQL.replace("'LST-0000000007'", f"'{listing}'")
    got = spark_rows(history.listing_price_history(spark, data_dir, listing))
    assert_same_rows(got, duck_rows(duck(data_dir), sql), ordered=True, context="listing_price_history")


def test_streaming_check_counts_match_reference(spark, data_root):
    """The counts the stream publishes, computed over all rows at once, equal the reference."""
    from stayflow.sources.schemas import BOOKINGS

    for folder in ("sf0.001", "odd"):
        data_dir = f"{data_root}/{folder}"
        rows = spark.read.parquet(f"{data_dir}/raw_bookings.parquet").select(*BOOKINGS.raw_columns)
        got = booking_checks.counts_from_facts(booking_checks.row_facts(rows))
        expected = duck_rows(duck(data_dir), booking_checks.STREAMING_BOOKING_CHECKS_SQL)
        assert_same_rows(spark_rows(got), expected, context=f"streaming booking checks on {folder}")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restated_revenue_equals_a_full_build_at_each_month_end(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    con = duck(data_dir)
    months = [m for (m,) in con.execute(
        "SELECT DISTINCT substr(ingestion_date, 1, 7) FROM (SELECT ingestion_date FROM raw_bookings UNION ALL SELECT ingestion_date FROM raw_listings) ORDER BY 1"
    ).fetchall()]
    expected = []
    for month in months:
        for t in ("raw_bookings", "raw_listings"):
            con.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet') WHERE substr(ingestion_date, 1, 7) <= '{month}'")
        expected += [(month, *row) for row in duck_rows(con, f"SELECT booking_month, total_bookings, cancelled_bookings, total_revenue_usd FROM ({reports.REVENUE_BY_MONTH_SQL})")]
    last = {row[1]: row[4] for row in expected if row[0] == months[-1]}
    expected = [(*row, round(last.get(row[1], 0) - row[4], 6)) for row in expected]
    assert_same_rows(spark_rows(models.revenue_restatements(spark, data_dir)), expected, context=folder)
