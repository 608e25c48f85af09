"""Structured Streaming jobs over landed batch files.

Every job reads Parquet batch files as they appear in an inbox folder (with a
declared schema, so nothing is inferred), keeps its progress in a checkpoint
folder and writes through a fault-tolerant sink, so a restart on the same
checkpoint neither loses nor repeats a batch.

- landing: appends every row to a dt-partitioned Parquet lake;
- first-delivery dedup: keeps, per event id, the first arrival (smallest
  received_at, then the staging order), with no lateness limit; each
  micro-batch is compared with the rows landed before it, so no state of all
  ids is held in memory;
- running aggregates (daily pageviews, ingest monitor, gateway error rate):
  published as a catalog table per micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trailmark.functions.expressions import (
    high_engagement,
    parse_instant,
    path_category,
    utc_date,
)
from trailmark.operators.dedup import earliest_delivery, keep_first
from trailmark.plans.catalog import RollingTable
from trailmark.plans.gateway import gateway_error_rate
from trailmark.plans.audits import bad_device
from trailmark.schemas import ANONYMOUS, RAW, RAW_COLUMNS

BATCH_SCHEMA = T.StructType(
    [
        *RAW.fields,
        T.StructField("object_key", T.StringType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("dt", T.StringType(), True),
    ]
)
LAKE_OUT_SCHEMA = T.StructType([*RAW.fields, T.StructField("dt", T.StringType(), True)])
# Rows landed by the first-delivery dedup, with the micro-batch that wrote them.
KEPT_SCHEMA = T.StructType(
    [
        *LAKE_OUT_SCHEMA.fields,
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("batch_id", T.LongType(), True),
    ]
)

GATEWAY_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("method", T.StringType(), True),
        T.StructField("content_type", T.StringType(), True),
        T.StructField("user_agent", T.StringType(), True),
        T.StructField("content_length", T.LongType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("object_key", T.StringType(), True),
        T.StructField("error_body", T.StringType(), True),
        T.StructField("dt", T.StringType(), True),
    ]
)


def read_stream(spark: SparkSession, inbox: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files under `inbox` (dt-partitioned) as a stream, oldest files first."""
    reader = spark.readStream.schema(schema).option("basePath", inbox)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(inbox)


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_landing(batches: DataFrame, lake_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every streamed row (seven raw columns, unchanged) under dt=<arrival date>."""
    out = batches.select(*RAW_COLUMNS, "dt")
    writer = (
        out.writeStream.format("parquet")
        .option("path", lake_root)
        .option("checkpointLocation", checkpoint)
        .option("compression", "snappy")
        .partitionBy("dt")
        .outputMode("append")
    )
    return _run(writer, available_now)


class QueryGroup:
    """Several streaming queries started together and awaited together."""

    def __init__(self, *queries: StreamingQuery):
        self.queries = queries

    def awaitTermination(self) -> None:
        for q in self.queries:
            q.awaitTermination()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()


def delivery_order() -> Column:
    """Struct ordering the deliveries of one id: smallest arrival first, then the
    staging order (each field ascending, NULLs last, NaN above numbers), then dt."""
    parts = [F.col("received_at")]
    for c in ("timestamp", "user_id", "event_type", "page_path", "device", "duration_seconds"):
        parts += [F.col(c).isNull(), F.col(c)]
    parts.append(F.col("dt"))
    return F.struct(*[p.alias(f"k{i}") for i, p in enumerate(parts)])


def read_kept(spark: SparkSession, kept_root: str) -> DataFrame:
    """All rows landed by land_first_deliveries, with their micro-batch."""
    return spark.read.schema(KEPT_SCHEMA).option("basePath", kept_root).parquet(kept_root)


def first_deliveries(batch: DataFrame) -> DataFrame:
    """Per non-NULL event id, its first delivery among the rows of one micro-batch."""
    rows = batch.where(F.col("event_id").isNotNull()).select(*LAKE_OUT_SCHEMA.fieldNames(), "received_at")
    return keep_first(rows, ["event_id"], [F.asc("received_at"), *earliest_delivery(), F.asc("dt")])


@contextmanager
def landed_rivals(batch: DataFrame, batch_id: int, kept_root: str) -> Iterator[DataFrame]:
    """Rows landed by older micro-batches with an id of this one; where hashes collide, a few others too.

    Only hashes of the ids are compared for all landed rows. Few are found, as
    most arrivals are new, and whole rows are read for these alone.
    """
    spark, key = batch.sparkSession, F.xxhash64("event_id").alias("key")
    if batch_id == 0:
        yield spark.createDataFrame([], KEPT_SCHEMA)
        return
    landed = read_kept(spark, kept_root).where(F.col("batch_id") < batch_id)
    found = landed.select(key).join(batch.select(key), "key", "left_semi").distinct().persist()
    found.count()  # so that its size is known when the next join is planned
    rivals = landed.withColumn("key", key).join(found, "key", "left_semi").drop("key").persist()
    try:
        yield rivals
    finally:
        rivals.unpersist()
        found.unpersist()


def land_first_deliveries(batch: DataFrame, batch_id: int, kept_root: str) -> None:
    """Land the rows of a micro-batch that come before every delivery of their id landed so far.

    A delivery days later is still a duplicate. A row that arrived earlier than
    the one kept takes its place, as the id's latest landed row counts. Only
    older micro-batches are compared, so one that runs again lands the same rows.
    """
    with landed_rivals(batch, batch_id, kept_root) as rivals:
        _land_before(rivals, batch, batch_id, kept_root)


def _land_before(rivals: DataFrame, batch: DataFrame, batch_id: int, kept_root: str) -> None:
    landed = rivals.select(F.col("event_id").alias("landed_id"), delivery_order().alias("landed_order"))
    known = (F.col("event_id") == F.col("landed_id")) & (F.col("landed_order") <= F.col("order"))
    first = first_deliveries(batch).withColumn("order", delivery_order()).join(landed, known, "left_anti").drop("order")
    _batch_writer(kept_root)(first, batch_id)


def _batch_writer(out_root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # One folder per micro-batch, overwritten when a batch is run again.
        batch.write.mode("overwrite").option("compression", "snappy").parquet(f"{out_root}/batch_id={batch_id}")

    return write


def start_dedup(batches: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> QueryGroup:
    """Land first deliveries under out_root/kept and NULL-id rows under out_root/null_ids.

    Two queries on the same source: the first deliveries landed per
    micro-batch, and the NULL-id rows appended unchanged (copies included).
    Read the result with read_first_deliveries.
    """
    kept = batches.writeStream.option("checkpointLocation", f"{checkpoint}/kept").foreachBatch(
        lambda batch, batch_id: land_first_deliveries(batch, batch_id, f"{out_root}/kept")
    )
    nulls = (
        batches.where(F.col("event_id").isNull())
        .select(*LAKE_OUT_SCHEMA.fieldNames())
        .writeStream.format("parquet")
        .option("path", f"{out_root}/null_ids")
        .option("checkpointLocation", f"{checkpoint}/null_ids")
        .partitionBy("dt")
        .outputMode("append")
    )
    return QueryGroup(_run(kept, available_now), _run(nulls, available_now))


def read_first_deliveries(spark: SparkSession, out_root: str) -> DataFrame:
    """The deduplicated rows landed by start_dedup: per id the row of its latest micro-batch."""
    nulls = spark.read.schema(LAKE_OUT_SCHEMA).parquet(f"{out_root}/null_ids")
    return latest_kept(spark, f"{out_root}/kept").unionByName(nulls)


def latest_kept(spark: SparkSession, kept_root: str) -> DataFrame:
    """The row that each event id keeps after all micro-batches so far."""
    return keep_first(read_kept(spark, kept_root), ["event_id"], [F.desc("batch_id")]).drop("batch_id", "received_at")


def _publisher(table: str, warehouse: str, finish: Callable[[DataFrame], DataFrame] | None):
    rolling = RollingTable(table, warehouse)

    def publish(batch: DataFrame, batch_id: int) -> None:
        rolling.publish(finish(batch) if finish else batch)

    return publish


def start_published_aggregate(
    aggregate: DataFrame,
    table: str,
    warehouse: str,
    checkpoint: str,
    available_now: bool = True,
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Keep a running aggregate in the state store and publish it whole after each micro-batch.

    `finish` (optional) turns the aggregate's rows into the published rows.
    Publishing writes a new table version, so re-running a micro-batch after
    a failure publishes the same rows again.
    """
    writer = (
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publisher(table, warehouse, finish))
    )
    return _run(writer, available_now)


def read_published(spark: SparkSession, table: str) -> DataFrame:
    """The latest published version of a streamed aggregate.

    Micro-batches publish from the stream's own session, so this session's
    cached view of the table is refreshed first.
    """
    spark.catalog.refreshTable(table)
    return spark.table(table)


PAGEVIEW_COUNTS = ("pageviews", "high_engagement_pageviews")


def start_daily_pageviews(
    batches: DataFrame, kept_root: str, table: str, warehouse: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Deduplicate a stream under kept_root and publish daily pageviews of the kept rows after each micro-batch.

    A later file can displace a kept row, which may move a view to another
    date. So each micro-batch counts the rows it lands and takes off those they
    displace. Its counts go to a folder beside kept_root, and the totals are
    the sums. A micro-batch that runs again replaces its own folders.
    """
    counts_root = f"{kept_root.rstrip('/')}_counts"
    count, rolling = _batch_writer(counts_root), RollingTable(table, warehouse)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with landed_rivals(batch, batch_id, kept_root) as rivals:
            _land_before(rivals, batch, batch_id, kept_root)
            landed = read_kept(spark, kept_root).where(F.col("batch_id") == batch_id)
            displaced = keep_first(rivals.join(landed.select("event_id"), "event_id", "left_semi"), ["event_id"], [F.desc("batch_id")])
            taken_off = daily_pageviews(displaced).withColumns({c: -F.col(c) for c in PAGEVIEW_COUNTS})
            count(daily_pageviews(landed).unionByName(taken_off), batch_id)
        totals = spark.read.parquet(counts_root).groupBy("event_date", "primary_category")
        rolling.publish(totals.agg(*(F.sum(c).alias(c) for c in PAGEVIEW_COUNTS)).where("pageviews != 0"))

    writer = batches.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _run(writer, available_now)


def daily_pageviews(deduped: DataFrame, anonymous: str = ANONYMOUS) -> DataFrame:
    """Running pageviews and engaged views per (UTC event date, display category).

    Rows with a NULL category are left out; a late row updates its own date.
    """
    facts = deduped.where(F.col("event_id").isNotNull()).select(
        utc_date(parse_instant("timestamp")).alias("event_date"),
        F.upper(path_category(F.lower("page_path"))).alias("primary_category"),
        high_engagement("duration_seconds").alias("is_high_engagement"),
    )
    return (
        facts.where(F.col("primary_category").isNotNull())
        .groupBy("event_date", "primary_category")
        .agg(F.count(F.lit(1)).alias("pageviews"), F.count_if("is_high_engagement").alias("high_engagement_pageviews"))
    )


MONITOR_COUNTS = ("objects", "rows", "null_id_rows", "null_user_rows", "null_timestamp_rows", "bad_device_rows")


def arrived(batch: DataFrame) -> DataFrame:
    """Objects, rows and rule violations per arrival date among the rows of one micro-batch."""
    return batch.groupBy("dt").agg(
        F.count_distinct("object_key").alias("objects"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("event_id").isNull()).alias("null_id_rows"),
        F.count_if(F.col("user_id").isNull()).alias("null_user_rows"),
        F.count_if(F.col("timestamp").isNull()).alias("null_timestamp_rows"),
        F.count_if(bad_device()).alias("bad_device_rows"),
    )


def start_ingest_monitor(
    batches: DataFrame, counts_root: str, table: str, warehouse: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Publish objects, rows and rule violations per arrival date after each micro-batch.

    An object is stored whole and so arrives in one micro-batch, which counts
    it. Each micro-batch leaves one row per date under counts_root, which a
    repeated run replaces, and the totals are their sums. No state is kept.
    """
    land, rolling = _batch_writer(counts_root), RollingTable(table, warehouse)

    def write(batch: DataFrame, batch_id: int) -> None:
        land(arrived(batch), batch_id)
        counts = batch.sparkSession.read.parquet(counts_root)
        rolling.publish(counts.groupBy("dt").agg(*(F.sum(c).cast("bigint").alias(c) for c in MONITOR_COUNTS)))

    writer = batches.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _run(writer, available_now)


def gateway_hourly(requests: DataFrame) -> DataFrame:
    """Running requests, failures, empty payloads, server errors and failure share per UTC hour."""
    return gateway_error_rate(requests)

