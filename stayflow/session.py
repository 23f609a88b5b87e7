"""Session settings and the shared work folder.

State that outlives one plan (merged tables, snapshot history, stream progress,
bronze appends) is written under the shared folder the cluster names in
``spark.checkpoint.dir``, never under a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library's plans rely on.  AQE re-plans joins at runtime (broadcasting a
# side only when its measured size is under the threshold), coalesces small shuffle
# partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "stayflow", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: stayflow keeps tables and stream progress "
            "in that shared folder"
        )
    return root.rstrip("/")


def ensure_shared_root(spark: SparkSession) -> str:
    """The shared folder; a session on this machine alone gets a temporary one if none is set."""
    try:
        return shared_root(spark)
    except RuntimeError:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return shared_root(spark)


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run's state."""
    return f"{shared_root(spark)}/stayflow/{name}-{uuid.uuid4().hex[:12]}"
