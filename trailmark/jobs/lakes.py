"""Jobs that write lakes: landing, JSON migration, compaction and quarantine.

Outputs go to fresh folders under the session's shared workspace, so running
a job twice never mixes its outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.plans import audits, erasure, json_audits, json_ingest
from trailmark.plans.catalog import point_table
from trailmark.plans.refresh import refresh
from trailmark.schemas import RAW_COLUMNS
from trailmark.session import fresh_workspace, workspace
from trailmark.sources.json_lake import lake_rows_from_drops
from trailmark.sources.lake import compact, land_batch, publish_lake_view, read_lake
from trailmark.sources.tables import read_json_drops, read_raw_events, read_raw_rows

RAW_LAKE_TABLE = "raw_clickstream_lake"
CLEAN_TABLE = "raw_events_clean"
QUARANTINE_TABLE = "raw_events_quarantine"


def land_event_batches(spark: SparkSession, root: str) -> DataFrame:
    """Land every delivered batch under its arrival date and count stored rows per date."""
    lake_root = fresh_workspace(spark, "lake")
    land_batch(read_raw_events(spark, root), lake_root)
    return read_lake(spark, lake_root).groupBy("dt").agg(F.count(F.lit(1)).alias("row_count"))


def migrate_json_lake(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the JSON lake as Snappy Parquet partitioned by the files' write date."""
    lake_root = fresh_workspace(spark, "json_migrated")
    rows = lake_rows_from_drops(read_json_drops(spark, root))
    out = rows.hint("rebalance", "dt")
    out.write.mode("errorifexists").option("compression", "snappy").partitionBy("dt").parquet(lake_root)
    lake = spark.read.schema(
        "event_id string, user_id string, timestamp string, event_type string, page_path string, "
        "device string, duration_seconds double, object_key string, dt string"
    ).parquet(lake_root)
    return lake.select(*RAW_COLUMNS, "dt", "object_key")


def erase_visitor(spark: SparkSession, root: str, visitor: str = "USR_4242", new_root: str | None = None) -> DataFrame:
    """Write both lakes without a visitor, rebuild every model from them, and report each object that held the visitor.

    The new lakes are tables under `new_root`, a fresh folder by default. The
    lakes under `root` stay until their owner removes them.
    """
    new_root = new_root or fresh_workspace(spark, "lakes_after_erasure")
    events, drops = read_raw_events(spark, root), read_json_drops(spark, root)
    erasure.write_lakes_without(events, drops, visitor, new_root)
    refresh(read_raw_rows(spark, new_root), workspace(spark, "warehouse"))
    return erasure.objects_holding(events, drops, visitor)


def ingest_json_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Load every file of a JSON lake folder, set broken ones aside, and report what became of each."""
    return json_ingest.ingest_folder(spark, folder, fresh_workspace(spark, "broken_json"), workspace(spark, "warehouse"))


def compact_lake_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Land batches as small files, then rewrite each date into files of at least 64 MB."""
    lake_root = fresh_workspace(spark, "lake")
    batches = read_raw_events(spark, root).repartition("object_key")
    batches.select(*RAW_COLUMNS, "dt").write.option("compression", "snappy").partitionBy("dt").parquet(lake_root)
    publish_lake_view(spark, RAW_LAKE_TABLE, lake_root)
    return compact(spark, lake_root, fresh_workspace(spark, "lake_compacted"), RAW_LAKE_TABLE)


def quarantine_invalid_events(spark: SparkSession, root: str) -> DataFrame:
    """Split raw rows into a clean set and a quarantine with reasons; return the quarantine.

    Each set is written on its own, straight from a scan. A single write dealt
    by verdict would sort all rows of a task first, in memory that grows with them.
    """
    out_root = fresh_workspace(spark, "quarantine")
    classified = audits.classify_rows(read_raw_events(spark, root))
    clean = classified.where("reason IS NULL").withColumn("reason", F.lit(None).cast("string"))
    for table, rows in ((CLEAN_TABLE, clean), (QUARANTINE_TABLE, classified.where("reason IS NOT NULL"))):
        rows.write.option("compression", "snappy").parquet(f"{out_root}/{table}")
        point_table(spark, table, f"{out_root}/{table}")
    return spark.table(QUARANTINE_TABLE).select(*RAW_COLUMNS, "object_key", "reason")


def refresh_with_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Set bad rows aside with their reasons, then refresh every model from the rest behind the gate."""
    quarantine_invalid_events(spark, root)
    return refresh(spark.table(CLEAN_TABLE), workspace(spark, "warehouse"), gated=True).mart


def json_layout_census(spark: SparkSession, root: str) -> DataFrame:
    """Files, records and bytes of the JSON lake per file layout."""
    return json_audits.json_layout_census(read_json_drops(spark, root))


def json_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Top-level keys of JSON records: how often each appears or is missing."""
    return json_audits.json_schema_drift(read_json_drops(spark, root))
