"""Erasing a visitor from the Parquet lake and the JSON lake.

Both lakes are written anew without the visitor's rows, each in one pass that
moves no row that stays by anything but its arrival date. A JSON file without
the visitor keeps its text; in others the remaining records keep theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.schemas import RAW_AS_TEXT
from trailmark.sources.json_lake import body_of_records, checked_records, record_texts
from trailmark.sources.tables import JSON_DROPS, RAW_EVENTS, table_path


def belongs_to(visitor: str, user_id: Column) -> Column:
    """True if a user id names the visitor, whatever its case and the spaces around it; a missing id never does."""
    return F.coalesce(F.lower(F.trim(user_id)) == F.lower(F.trim(F.lit(visitor))), F.lit(False))


def _erased_records(drops: DataFrame, visitor: str) -> DataFrame:
    """`drops` with `erased`, an array that tells for each record of a file whether it is the visitor's."""
    users = checked_records(F.col("body"), RAW_AS_TEXT)
    return drops.withColumn("erased", F.transform(users, lambda record: belongs_to(visitor, record["user_id"])))


def objects_holding(events: DataFrame, drops: DataFrame, visitor: str) -> DataFrame:
    """(lake, object_key, rows_before, rows_erased) for each stored object that holds the visitor."""
    rows = events.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("rows_before"), F.count_if(belongs_to(visitor, F.col("user_id"))).alias("rows_erased")
    )
    records = (
        _erased_records(drops, visitor)
        .groupBy("object_key")
        .agg(
            F.sum(F.size("erased")).cast("long").alias("rows_before"),
            F.sum(F.size(F.filter("erased", lambda erased: erased))).cast("long").alias("rows_erased"),
        )
    )
    both = rows.select(F.lit("parquet").alias("lake"), "*").unionByName(records.select(F.lit("json").alias("lake"), "*"))
    return both.where(F.col("rows_erased") > 0)


def write_lakes_without(events: DataFrame, drops: DataFrame, visitor: str, new_root: str) -> None:
    """Write both lakes without the visitor as tables under `new_root`, which must not hold them yet.

    A JSON file whose records are all erased disappears, and so does a stored
    batch. Files without any record stay as they are.
    """
    others = events.where(~belongs_to(visitor, F.col("user_id"))).hint("rebalance", "dt")
    others.write.option("compression", "snappy").partitionBy("dt").parquet(table_path(new_root, RAW_EVENTS))

    held = F.exists("erased", lambda erased: erased)
    left = F.filter(record_texts(F.when(held, F.col("body"))), lambda text, k: ~F.get("erased", k))
    body = F.when(held, body_of_records(left, F.col("body"))).otherwise(F.col("body"))
    kept = _erased_records(drops, visitor).where(F.coalesce(~F.forall("erased", lambda erased: erased) | (F.size("erased") == 0), F.lit(True)))
    kept.withColumn("body", body).drop("erased").write.parquet(table_path(new_root, JSON_DROPS))
