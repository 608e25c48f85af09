"""Census and schema drift of the older JSON lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.schemas import RAW_COLUMNS
from trailmark.sources.json_lake import body_layout, record_count, record_key_names


def json_layout_census(drops: DataFrame) -> DataFrame:
    """Files, records and UTF-8 bytes per file layout."""
    return (
        drops.select(
            body_layout("body").alias("layout"),
            record_count("body").alias("records"),
            F.octet_length("body").cast("bigint").alias("bytes"),
        )
        .groupBy("layout")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("records").cast("bigint").alias("records"),
            F.sum("bytes").cast("bigint").alias("bytes"),
        )
    )


def json_schema_drift(drops: DataFrame, expected: tuple[str, ...] = RAW_COLUMNS) -> DataFrame:
    """Per top-level key (and every expected key): records and files having it.

    Records are exploded into their key names and counted per key; the total
    number of records is one aggregate over the same rows, computed first
    and brought in as a literal.
    """
    records = record_key_names(drops)
    total = records.agg(F.count(F.lit(1))).first()[0]
    keyed = records.select("object_key", F.explode("keys").alias("key_name"))
    counted = keyed.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("records_with_key"),
        F.count_distinct("object_key").alias("files_with_key"),
    )
    spark = drops.sparkSession
    absent = spark.createDataFrame([(k, 0, 0) for k in expected], "key_name string, records_with_key bigint, files_with_key bigint")
    merged = counted.unionByName(absent).groupBy("key_name").agg(
        F.max("records_with_key").alias("records_with_key"),
        F.max("files_with_key").alias("files_with_key"),
    )
    return merged.select(
        "key_name",
        F.col("key_name").isin(*expected).alias("expected"),
        "records_with_key",
        (F.lit(total) - F.col("records_with_key")).cast("bigint").alias("records_without_key"),
        "files_with_key",
    )
