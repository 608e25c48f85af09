"""Readers for the three source tables.

Each source is a Parquet table at <root>/<name>.parquet. Readers select only
the declared columns, so a query that needs a few of them scans only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.schemas import LAKE, LAKE_COLUMNS, RAW_COLUMNS

RAW_EVENTS = "raw_events"
GATEWAY_REQUESTS = "gateway_requests"
JSON_DROPS = "json_drops"

GATEWAY_COLUMNS = (
    "request_id",
    "received_at",
    "method",
    "content_type",
    "user_agent",
    "content_length",
    "status",
    "object_key",
    "error_body",
)
JSON_DROP_COLUMNS = ("object_key", "written_at", "body")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_raw_events(spark: SparkSession, root: str, dt_from: str | None = None, dt_to: str | None = None) -> DataFrame:
    """The landed lake: one row per delivered event row with its batch columns.

    The declared schema keeps dt as text on a dt-partitioned lake too.
    dt_from and dt_to (inclusive YYYY-MM-DD arrival dates) restrict the read;
    the filter reaches the scan, as a partition filter on a dt-partitioned lake
    and as a pushed row-group filter on a single file.
    """
    df = spark.read.schema(LAKE).parquet(table_path(root, RAW_EVENTS)).select(*LAKE_COLUMNS)
    return restrict_arrival_dates(df, dt_from, dt_to)


def restrict_arrival_dates(df: DataFrame, dt_from: str | None, dt_to: str | None) -> DataFrame:
    if dt_from is not None:
        df = df.where(F.col("dt") >= F.lit(dt_from))
    if dt_to is not None:
        df = df.where(F.col("dt") <= F.lit(dt_to))
    return df


def read_raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """Only the seven raw event columns of the lake."""
    return read_raw_events(spark, root).select(*RAW_COLUMNS)


def read_gateway_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, GATEWAY_REQUESTS).select(*GATEWAY_COLUMNS)


def read_json_drops(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, JSON_DROPS).select(*JSON_DROP_COLUMNS)
