"""Ingest health from the gateway log, and its reconciliation with the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.functions.expressions import percent, utc_date, utc_hour

STORED = 200
EMPTY_BODY = 400
SERVER_ERROR = 500


def gateway_daily_outcomes(requests: DataFrame) -> DataFrame:
    """Requests, bytes and stored objects per UTC day, exact method and status."""
    return (
        requests.withColumn("request_date", utc_date("received_at"))
        .groupBy("request_date", "method", "status")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum("content_length").cast("bigint").alias("bytes"),
            F.count("object_key").alias("stored_objects"),
        )
    )


def stored_requests(requests: DataFrame) -> DataFrame:
    """Successful requests that name the object they stored."""
    return requests.where((F.col("status") == F.lit(STORED)) & F.col("object_key").isNotNull())


def batch_size_vs_payload(requests: DataFrame, lake: DataFrame) -> DataFrame:
    """Each stored object found in both the log and the lake: payload bytes against rows."""
    objects = lake.groupBy("object_key").agg(F.count(F.lit(1)).alias("row_count"))
    return (
        stored_requests(requests)
        .select("object_key", "request_id", "content_length")
        .join(objects, "object_key", "inner")
        .withColumn("bytes_per_row", F.col("content_length").cast("double") / F.col("row_count"))
    )


def orphan_objects(requests: DataFrame, lake: DataFrame) -> DataFrame:
    """Object keys present only in the lake or only among successful log requests."""
    in_lake = lake.where(F.col("object_key").isNotNull()).select("object_key").distinct().withColumn("in_lake", F.lit(True))
    in_log = stored_requests(requests).select("object_key").distinct().withColumn("in_log", F.lit(True))
    both = in_lake.join(in_log, "object_key", "full_outer")
    return both.where(F.col("in_lake").isNull() | F.col("in_log").isNull()).select(
        "object_key",
        F.when(F.col("in_log").isNull(), F.lit("lake_only")).otherwise(F.lit("log_only")).alias("side"),
    )


def gateway_error_rate(requests: DataFrame) -> DataFrame:
    """Requests, failures, empty payloads and server errors per UTC hour."""
    status = F.col("status")
    return (
        requests.withColumn("hour_start", utc_hour("received_at"))
        .groupBy("hour_start")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(status != F.lit(STORED)).alias("failed"),
            F.count_if(status == F.lit(EMPTY_BODY)).alias("empty_payloads"),
            F.count_if(status >= F.lit(SERVER_ERROR)).alias("server_errors"),
        )
        .withColumn("failed_pct", percent("failed", "requests"))
    )
