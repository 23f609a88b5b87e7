"""The four raw entities as delivered: column order, key and bronze table name.

Every raw column is nullable text; ``ingestion_date`` comes from the delivery folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Entity:
    name: str  # folder name of its landing files, e.g. "bookings"
    table: str  # bronze table name, e.g. "raw_bookings"
    columns: tuple[str, ...]  # delivered columns, in file order, without ingestion_date

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def raw_columns(self) -> list[str]:
        return [*self.columns, "ingestion_date"]

    @property
    def schema(self) -> T.StructType:
        """All-string bronze schema, ``ingestion_date`` last."""
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.raw_columns])

    @property
    def file_schema(self) -> T.StructType:
        """All-string schema of one delivered CSV file (no ingestion_date)."""
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.columns])


HOSTS = Entity(
    "hosts",
    "raw_hosts",
    (
        "host_id", "host_name", "host_email", "host_since", "city", "country", "superhost",
        "total_listings", "response_rate", "acceptance_rate", "identity_verified",
    ),
)
LISTINGS = Entity(
    "listings",
    "raw_listings",
    (
        "listing_id", "host_id", "neighbourhood", "city", "country", "room_type", "price_usd",
        "min_nights", "max_nights", "availability_365", "rating", "review_count", "created_at",
    ),
)
BOOKINGS = Entity(
    "bookings",
    "raw_bookings",
    (
        "booking_id", "listing_id", "guest_id", "host_id", "check_in", "check_out", "nights",
        "total_price_usd", "booking_status", "payment_method", "created_at",
    ),
)
REVIEWS = Entity(
    "reviews",
    "raw_reviews",
    (
        "review_id", "booking_id", "listing_id", "reviewer_id", "rating", "cleanliness",
        "communication", "location", "value", "review_text", "reviewed_at",
    ),
)

ENTITIES: dict[str, Entity] = {e.name: e for e in (HOSTS, LISTINGS, BOOKINGS, REVIEWS)}
BY_TABLE: dict[str, Entity] = {e.table: e for e in ENTITIES.values()}

# Accepted values declared by the quality checks.
ROOM_TYPES = ("Entire home", "Private room", "Shared room")
BOOKING_STATUSES = ("confirmed", "cancelled", "completed", "pending")
REVIEW_RATINGS = (1, 2, 3, 4, 5)
