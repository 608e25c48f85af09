"""Repeatable test events and the faults a real client introduces, at any size.

Every random choice is a draw in [0, 1) from the MD5 of "<seed>:<salt>:<row id>"
(its first 8 hex digits over 2^32), so a row's values depend only on the seed
and its id, never on partitioning or on how many tasks run. Generation starts
from `spark.range`, so rows are made in parallel on the executors and nothing
passes through the driver.

The value pools and fault rates are those of the original web client:
- event types: page_view, add_to_cart, click_signup, checkout_success
- pages: /home, /product/101, /pricing, /checkout, /blog
- devices: desktop, mobile, tablet
- event ids 100000 to 999999 (they may collide), users USR_1000 to USR_9999,
  dwell times 0.5 to 45.0 seconds to two places;
- 5% of users missing, 5% of paths upper-cased, 2% of events sent twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EVENT_TYPES = ("page_view", "add_to_cart", "click_signup", "checkout_success")
PAGES = ("/home", "/product/101", "/pricing", "/checkout", "/blog")
DEVICES = ("desktop", "mobile", "tablet")

NULL_USER_RATE = 0.05
UPPER_PATH_RATE = 0.05
DUPLICATE_RATE = 0.02

ROW_ID = "row_id"
BATCH = "batch_no"


def uniform(seed: int, salt: str, row_id: Column | str = ROW_ID) -> Column:
    """A repeatable draw in [0, 1) for each row: MD5 of seed, salt and row id."""
    row_id = F.col(row_id) if isinstance(row_id, str) else row_id
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(salt), row_id.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(2**32))


def _pick(values: Sequence[str], draw: Column) -> Column:
    index = F.floor(draw * F.lit(len(values))).cast("int") + F.lit(1)
    return F.element_at(F.array(*[F.lit(v) for v in values]), index)


def _between(draw: Column, low: int, high: int) -> Column:
    """A whole number from low to high inclusive."""
    return F.lit(low) + F.floor(draw * F.lit(high - low + 1)).cast("long")


def generate_events(
    spark: SparkSession,
    n: int,
    seed: int = 0,
    start: str = "2024-01-01 00:00:00",
    seconds_apart: float = 1.0,
    partitions: int | None = None,
) -> DataFrame:
    """n raw events with row ids 0..n-1, drawn uniformly from the pools.

    Event i happens `seconds_apart` * i after `start` (UTC) and its time is
    written as ISO text with microseconds and a +00:00 offset.
    """
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    rid = F.col("id")
    start_micros = F.unix_micros(F.to_timestamp(F.lit(start)))
    instant = F.timestamp_micros(start_micros + (rid * F.lit(seconds_apart * 1_000_000)).cast("long"))
    duration = F.round((F.lit(0.5) + uniform(seed, "duration", rid) * F.lit(44.5)) * F.lit(100), 0) / F.lit(100)
    return ids.select(
        rid.alias(ROW_ID),
        _between(uniform(seed, "event_id", rid), 100000, 999999).cast("string").alias("event_id"),
        F.concat(F.lit("USR_"), _between(uniform(seed, "user", rid), 1000, 9999).cast("string")).alias("user_id"),
        F.date_format(instant, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx").alias("timestamp"),
        _pick(EVENT_TYPES, uniform(seed, "event_type", rid)).alias("event_type"),
        _pick(PAGES, uniform(seed, "page", rid)).alias("page_path"),
        _pick(DEVICES, uniform(seed, "device", rid)).alias("device"),
        duration.alias("duration_seconds"),
    )


def inject_null_users(df: DataFrame, rate: float = NULL_USER_RATE, seed: int = 0) -> DataFrame:
    """Set user_id to NULL on a share `rate` of the rows."""
    return df.withColumn("user_id", F.when(uniform(seed, "null_user") >= F.lit(rate), F.col("user_id")))


def inject_case_noise(df: DataFrame, rate: float = UPPER_PATH_RATE, seed: int = 0) -> DataFrame:
    """Upper-case page_path on a share `rate` of the rows, independently of other faults."""
    noisy = F.when(uniform(seed, "upper_path") < F.lit(rate), F.upper("page_path")).otherwise(F.col("page_path"))
    return df.withColumn("page_path", noisy)


def assign_batches(df: DataFrame, batch_size: int) -> DataFrame:
    """Number the batches of `batch_size` consecutive row ids (0, 1, ...)."""
    return df.withColumn(BATCH, F.floor(F.col(ROW_ID) / F.lit(batch_size)).cast("long"))


def inject_duplicates(df: DataFrame, rate: float = DUPLICATE_RATE, seed: int = 0) -> DataFrame:
    """Add an exact copy of a share `rate` of the rows (same row id and batch).

    Copies are made after the other faults, so a copy repeats its original's
    missing user or upper-cased path.
    """
    return df.unionByName(df.where(uniform(seed, "duplicate") < F.lit(rate)))


def noisy_batches(
    events: DataFrame,
    batch_size: int = 20,
    seed: int = 0,
    null_user_rate: float = NULL_USER_RATE,
    upper_path_rate: float = UPPER_PATH_RATE,
    duplicate_rate: float = DUPLICATE_RATE,
) -> DataFrame:
    """Events with a row id as a client delivers them: missing users, upper-cased
    paths, batch numbers, then exact copies kept in their original's batch."""
    out = inject_null_users(events, null_user_rate, seed)
    out = inject_case_noise(out, upper_path_rate, seed)
    out = assign_batches(out, batch_size)
    return inject_duplicates(out, duplicate_rate, seed)
