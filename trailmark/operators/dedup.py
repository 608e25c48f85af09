"""Keep one row per key under a total order.

Deduplication is a rank-1 filter next to a row_number window. Spark plans it
as a partial top-1 per key in every map task (WindowGroupLimit), one shuffle
on the key, and a final top-1, so a hot key (for example all rows with a NULL
id, or one id shared by a third of the rows) contributes at most one row per
map task to the shuffle instead of all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"
_SHARED = "__shared"


def ascending(*names: str) -> list[Column]:
    """Ascending order on each column, NULLs last (NaN sorts above every number)."""
    return [F.asc_nulls_last(n) for n in names]


def descending(*names: str) -> list[Column]:
    """Descending order on each column, NULLs last."""
    return [F.desc_nulls_last(n) for n in names]


def earliest_delivery() -> list[Column]:
    """Order that decides which delivery of an event the staging table keeps: the
    smallest raw timestamp text in code-point order, then the smallest user,
    type, path, device and duration, NULLs last throughout."""
    return ascending("timestamp", "user_id", "event_type", "page_path", "device", "duration_seconds")


def latest_instant() -> list[Column]:
    """Order that keeps the latest parsed instant of a cleaned event, ties broken
    by the smallest cleaned user, type, path, device and duration."""
    return descending("event_timestamp") + ascending(
        "user_id", "event_type", "page_path", "device_type", "duration_seconds"
    )


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per distinct key (NULL keys form one group): the first under `order`."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)


def keep_earliest_delivery(raw: DataFrame, keys: Sequence[str] = ("event_id",)) -> DataFrame:
    """Raw rows deduplicated by event id, keeping the earliest delivery."""
    return keep_first(raw, keys, earliest_delivery())


def keep_latest_instant(events: DataFrame, keys: Sequence[str] = ("event_id",)) -> DataFrame:
    """Cleaned rows with a non-NULL id deduplicated by id, keeping the latest instant."""
    return keep_first(events.where(F.col("event_id").isNotNull()), keys, latest_instant())


def rows_sharing(df: DataFrame, *columns: str) -> DataFrame:
    """The rows whose values in `columns` are on several rows.

    Rows are counted by a 64-bit hash of the values, which takes little memory
    and few bytes to shuffle. Where hashes collide, a row that shares nothing
    may be among them, so callers still group by the values themselves.
    """
    hashed = df.withColumn(_SHARED, F.xxhash64(*columns))
    shared = hashed.groupBy(_SHARED).count().where("count > 1").select(_SHARED)
    return hashed.join(shared, _SHARED, "left_semi").drop(_SHARED)
