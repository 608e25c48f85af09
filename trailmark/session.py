"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a cluster session should carry for these jobs: adaptive execution
# coalesces small shuffles, splits skewed partitions of joins and turns a
# join into a broadcast only when the runtime size of a side is small.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "trailmark") -> SparkSession:
    """A local session for tests and timing runs, with the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    On a cluster the setting must name a folder every executor can reach. A
    local session without it gets a fresh temporary folder, which then also
    becomes its checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="trailmark-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared root for this application's outputs."""
    base = f"{shared_root(spark)}/trailmark/{spark.sparkContext.applicationId}"
    return "/".join([base, *parts])


def fresh_workspace(spark: SparkSession, *parts: str) -> str:
    """A new, never used folder under this application's workspace."""
    return workspace(spark, *parts, uuid.uuid4().hex[:12])
