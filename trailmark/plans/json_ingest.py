"""Loading a folder of JSON lake files in which some are broken.

Each file is loaded whole or not at all. The verdict on a file, its records
and the bytes of a broken one are saved once, and the report, the table of raw
rows and the folder of broken files all come from there, so they agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.plans.catalog import publish_table
from trailmark.schemas import RAW_AS_TEXT, RAW_COLUMNS
from trailmark.session import fresh_workspace
from trailmark.sources.json_lake import file_records, read_lake_folder, store_files, text_to_double

LOADED, EMPTY, BROKEN = "loaded", "empty", "broken"
JSON_EVENTS_TABLE = "raw_events_from_json"


def file_status(records: Column) -> Column:
    """loaded, empty or broken, from a file's records (NULL if some text is not a record)."""
    duration = "duration_seconds"
    no_number = F.exists(records, lambda r: r[duration].isNotNull() & text_to_double(r[duration], strict=False).isNull())
    return F.when(records.isNull() | no_number, BROKEN).when(F.size(records) == 0, EMPTY).otherwise(LOADED)


def judge_files(files: DataFrame) -> DataFrame:
    """(object_key, status, records, content): records of loaded files, and the bytes of broken ones."""
    body = F.col("content").cast("string")
    readable = F.when(F.is_valid_utf8(body), body)
    parsed = files.withColumn("parsed", F.transform(F.array(file_records(readable, RAW_AS_TEXT)), lambda x: F.struct(x.alias("records"), file_status(x).alias("status")))[0])
    status = F.col("parsed.status")
    return parsed.select(
        "object_key",
        status.alias("status"),
        F.when(status == LOADED, F.col("parsed.records")).alias("records"),
        F.when(status == BROKEN, F.col("content")).alias("content"),
    )


def ingest_folder(spark: SparkSession, root: str, broken_root: str, warehouse: str) -> DataFrame:
    """Load the JSON lake files below `root` and report (object_key, status, records) for each.

    The records of loaded files are published as table raw_events_from_json, in
    the seven raw columns and with the key of their file. Broken files are
    copied unchanged to the same key below `broken_root`.
    """
    saved = fresh_workspace(spark, "json_verdicts")
    judged = judge_files(read_lake_folder(spark, root))
    judged.write.option("compression", "snappy").partitionBy("status").parquet(saved)
    judged = spark.read.schema(judged.schema).parquet(saved)
    records = judged.where(F.col("status") == LOADED).select("object_key", F.explode("records").alias("record"))
    rows = records.select(
        *(F.col(f"record.{name}").alias(name) for name in RAW_COLUMNS[:-1]),
        text_to_double(F.col("record.duration_seconds")).alias("duration_seconds"),
        "object_key",
    )
    publish_table(rows, JSON_EVENTS_TABLE, warehouse)
    store_files(judged.where(F.col("status") == BROKEN), broken_root)
    return judged.select("object_key", "status", F.coalesce(F.size("records"), F.lit(0)).cast("bigint").alias("records"))
