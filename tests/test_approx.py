"""Distinct-count sketches against exact counts: within 5% for 95% of groups, 15% for all,
and within 1 where the exact count is at most 100."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stayflow.functions.temporal import month_key
from stayflow.plans import intermediate, reports
from stayflow.plans.layers import Bronze


def _check(pairs):
    assert pairs, "no groups"
    within5 = 0
    for approx, exact in pairs:
        err = abs(approx - exact)
        if exact <= 100:
            assert err <= 1, (approx, exact)
        assert err <= 0.15 * max(exact, 1), (approx, exact)
        within5 += err <= 0.05 * max(exact, 1)
    assert within5 >= 0.95 * len(pairs)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_active_listings_estimate(spark, data_root, folder):
    enriched = intermediate.int_bookings_enriched(Bronze.at(spark, f"{data_root}/{folder}"))
    exact = enriched.groupBy("host_id").agg(F.count_distinct("listing_id").alias("exact"))
    approx = reports.approx_active_listings_by_host(enriched)
    got = approx.join(exact, approx["host_id"].eqNullSafe(exact["host_id"]), "left")
    _check([(r["active_listings_approx"], r["exact"] or 0) for r in got.collect()])


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_distinct_guests_estimate(spark, data_root, folder):
    enriched = intermediate.int_bookings_enriched(Bronze.at(spark, f"{data_root}/{folder}"))
    exact = enriched.groupBy("city", month_key("check_in").alias("booking_month")).agg(
        F.count_distinct("guest_id").alias("exact")
    )
    approx = reports.approx_distinct_guests_by_city_month(enriched)
    same_group = approx["city"].eqNullSafe(exact["city"]) & approx["booking_month"].eqNullSafe(exact["booking_month"])
    got = approx.join(exact, same_group, "left").select(approx["*"], exact["exact"])
    rows = got.collect()
    _check([(r["guests_approx"], r["exact"] or 0) for r in rows])
    assert all(r["guests_approx"] <= r["bookings"] for r in rows)
