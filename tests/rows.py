"""Building small raw tables for tests: every column text, unspecified columns NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayflow.plans.layers import Bronze
from stayflow.sources.schemas import BOOKINGS, HOSTS, LISTINGS, REVIEWS


def raw(spark: SparkSession, entity, rows: list[dict]) -> DataFrame:
    data = [tuple(r.get(c) for c in entity.raw_columns) for r in rows]
    return spark.createDataFrame(data, entity.schema)


def bronze(spark: SparkSession, hosts=(), listings=(), bookings=(), reviews=()) -> Bronze:
    return Bronze(
        raw(spark, HOSTS, list(hosts)),
        raw(spark, LISTINGS, list(listings)),
        raw(spark, BOOKINGS, list(bookings)),
        raw(spark, REVIEWS, list(reviews)),
    )


def listing(k: str, **kw) -> dict:
    base = {"listing_id": k, "host_id": "H1", "city": "Town", "country": "Land", "room_type": "Entire home",
            "price_usd": "100.00", "availability_365": "100", "rating": "4.25", "ingestion_date": "2024-01-01"}
    return {**base, **kw}


def booking(k: str, **kw) -> dict:
    base = {"booking_id": k, "listing_id": "L1", "guest_id": "G1", "host_id": "H1", "check_in": "2024-03-01",
            "check_out": "2024-03-03", "nights": "2", "total_price_usd": "100.00", "booking_status": "confirmed",
            "payment_method": "card", "ingestion_date": "2024-01-01"}
    return {**base, **kw}


def host(k: str, **kw) -> dict:
    base = {"host_id": k, "host_name": "ann lee", "host_email": "A@X.COM", "city": "Town", "country": "Land",
            "superhost": "true", "total_listings": "1", "response_rate": "90", "acceptance_rate": "80",
            "identity_verified": "true", "ingestion_date": "2024-01-01"}
    return {**base, **kw}


def review(k: str, **kw) -> dict:
    base = {"review_id": k, "booking_id": "B1", "listing_id": "L1", "reviewer_id": "G1", "rating": "5",
            "cleanliness": "4.0", "communication": "4.0", "location": "4.0", "value": "4.0",
            "review_text": "fine", "ingestion_date": "2024-01-01"}
    return {**base, **kw}
