"""Positions of rows under an order, without sorting everything in one task.

Rows are dealt into ranges of the order, sorted there and saved. A row's
position is the number of rows in the ranges before its own plus its place in
that range, so only one count per range has to be brought together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.session import fresh_workspace

_TIE = "__tie"
_PLACE = "__place"
_RANGE = "__range"
_BEFORE = "__before"
_PLACE_BITS = 33  # monotonically_increasing_id: the partition, then this many bits for the row in it


def number_rows(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """`df` with a column `name` that counts its rows from 0 under `order`.

    Rows that `order` does not tell apart follow each other in any sequence,
    and may lie in different ranges, so that a row repeated very often does not
    gather in one task. The rows are saved in the shared workspace and read
    from there, which keeps the numbers fixed when an executor is lost.
    """
    spark = df.sparkSession
    path = fresh_workspace(spark, "numbered_rows")
    tied = df.withColumn(_TIE, F.monotonically_increasing_id())
    ranges = tied.repartitionByRange(*order, F.asc(_TIE)).sortWithinPartitions(*order, F.asc(_TIE)).drop(_TIE)
    placed = ranges.withColumn(_PLACE, F.monotonically_increasing_id())
    placed.write.option("compression", "snappy").parquet(path)
    saved = spark.read.schema(placed.schema).parquet(path)
    saved = saved.withColumn(_RANGE, F.shiftright(_PLACE, _PLACE_BITS))
    counts = saved.groupBy(_RANGE).agg(F.count("*").alias("n")).orderBy(_RANGE).collect()  # one row per range
    before, total = [], 0
    for row in counts:
        before.append((row[_RANGE], total))
        total += row.n
    starts = spark.createDataFrame(before, f"{_RANGE} long, {_BEFORE} long")
    place = F.col(_PLACE).bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    return saved.join(F.broadcast(starts), _RANGE).select(*df.columns, (F.col(_BEFORE) + place).alias(name))
