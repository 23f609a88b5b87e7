"""Large tables are shuffled to more tasks, so that one task does not hold more."""

from __future__ import annotations

from stayflow.operators import relational
from stayflow.plans import reports
from stayflow.streaming import booking_checks
from tests.rows import booking, bronze


def test_more_rows_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 10)
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert relational.tasks_for(spark.range(5)) == least
    assert relational.tasks_for(spark.range(10 * least + 1)) == least + 1
    with relational.shuffling_for(spark.range(10 * least + 1)):
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(least + 1)
    assert spark.conf.get("spark.sql.shuffle.partitions") == str(least)


def test_occupied_nights_are_counted_in_as_many_tasks_as_given(spark):
    stays = [booking("B1", check_in="2024-01-30", check_out="2024-03-02"),
             booking("B2", check_in="2024-02-28", check_out="2024-03-01")]
    nights = reports.monthly_occupied_nights(bronze(spark, bookings=stays).current.bookings, 11)
    assert nights.rdd.getNumPartitions() == 11
    found = {r["month"]: (r["booked_nights"], r["occupied_nights"], r["double_booked_nights"]) for r in nights.collect()}
    assert found == {"2024-01": (2, 2, 0), "2024-02": (31, 29, 2), "2024-03": (1, 1, 0)}


def test_booking_ids_are_compared_in_as_many_tasks_as_they_need(spark, monkeypatch, capsys):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 5)
    rows = bronze(spark, bookings=[booking(f"B{i % 60}", ingestion_date=f"2024-01-0{1 + i // 40}") for i in range(100)]).bookings
    counts = booking_checks.counts_from_facts(booking_checks.row_facts(rows))
    counts.explain()
    assert "hashpartitioning(booking_id#" in (plan := capsys.readouterr().out) and ", 20), REPARTITION_BY_NUM" in plan
    assert {r.ingestion_date: (r.rows, r.repeated_booking_id) for r in counts.collect()} == {
        "2024-01-01": (40, 0), "2024-01-02": (40, 20), "2024-01-03": (20, 20),
    }
