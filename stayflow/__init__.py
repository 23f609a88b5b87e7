"""stayflow: an ELT and analytics library for short-stay rental data on Apache Spark.

Raw CSV deliveries of hosts, listings, bookings and reviews land in a bronze layer
unchanged; stayflow cleans and types them, keeps keyed tables current with
high-water-mark merges and type-2 history, builds listing, revenue and host marts,
and validates every layer with declarative data-quality checks.

Everything is a ``DataFrame -> DataFrame`` function built from Spark's own
operators, so Catalyst plans each model as one query and the work scales with
the cluster.  Input and output paths are always passed in by the caller.
"""

__version__ = "0.1.0"
