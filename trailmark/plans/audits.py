"""Audits of the landed lake and the gateway log, before any cleaning.

They find repeated ids, NULLs, unaccepted devices, unparseable times,
retry copies, resent batches, conflicting versions of an event, spelling
variants and delivery lag, and reconcile lake objects with the gateway log.
Two raw rows are the same version when all seven raw columns are equal,
NULL equal to NULL, which is exactly how Spark groups rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmark.functions.expressions import (
    is_unparseable_instant,
    parse_instant,
    percent,
    try_parse_instant,
    utc_date,
)
from trailmark.operators.dedup import rows_sharing
from trailmark.schemas import ACCEPTED_DEVICES, ANONYMOUS, RAW_COLUMNS

NULL_EVENT_ID = "null_event_id"
NULL_TIMESTAMP = "null_timestamp"
BAD_TIMESTAMP = "bad_timestamp"
BAD_DEVICE = "bad_device"


def _rows() -> Column:
    return F.count(F.lit(1))


def bad_device(device: Column | None = None, accepted=ACCEPTED_DEVICES) -> Column:
    device = F.col("device") if device is None else device
    return device.isNotNull() & ~device.isin(*accepted)


def check_unique_raw(raw: DataFrame) -> DataFrame:
    """Non-NULL ids on more than one raw row, with rows and distinct objects carrying each."""
    return (
        rows_sharing(raw.where(F.col("event_id").isNotNull()).select("event_id", "object_key"), "event_id")
        .groupBy("event_id")
        .agg(_rows().alias("row_count"), F.count_distinct("object_key").alias("object_count"))
        .where(F.col("row_count") > 1)
    )


def raw_null_counts(raw: DataFrame) -> DataFrame:
    """NULL values per raw column, one row per column, in one scan."""
    wide = raw.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in RAW_COLUMNS])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in RAW_COLUMNS])
    return wide.select(F.inline(entries))


def check_accepted_devices_raw(raw: DataFrame) -> DataFrame:
    """Raw device values outside the accepted set (exact text), with row counts."""
    return raw.where(bad_device()).groupBy("device").agg(_rows().alias("row_count"))


def unparseable_timestamps(raw: DataFrame) -> DataFrame:
    """Raw rows whose time text is present but is not an ISO-8601 instant."""
    return raw.where(is_unparseable_instant("timestamp")).select(*RAW_COLUMNS, "object_key")


def quarantine_reason(accepted=ACCEPTED_DEVICES) -> Column:
    """First rule a raw row breaks, or NULL when it is fit for staging."""
    return (
        F.when(F.col("event_id").isNull(), F.lit(NULL_EVENT_ID))
        .when(F.col("timestamp").isNull(), F.lit(NULL_TIMESTAMP))
        .when(is_unparseable_instant("timestamp"), F.lit(BAD_TIMESTAMP))
        .when(bad_device(accepted=accepted), F.lit(BAD_DEVICE))
    )


def classify_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with their quarantine reason (NULL for rows fit for staging)."""
    return raw.select(*RAW_COLUMNS, "object_key", quarantine_reason().alias("reason"))


def event_lag(raw: DataFrame) -> DataFrame:
    """Raw rows with a time, with lag_days = arrival date minus UTC event date."""
    event_date = utc_date(try_parse_instant("timestamp"))
    return raw.where(F.col("timestamp").isNotNull()).withColumn(
        "lag_days", F.datediff(F.to_date("dt"), event_date)
    )


def arrival_lag_distribution(raw: DataFrame) -> DataFrame:
    """Rows and distinct objects per whole-day delivery delay."""
    return (
        event_lag(raw)
        .groupBy("lag_days")
        .agg(_rows().alias("rows"), F.count_distinct("object_key").alias("objects"))
    )


def late_rows_by_arrival_date(raw: DataFrame) -> DataFrame:
    """Per arrival date: rows, rows belonging to an earlier event date, largest lag, share late."""
    event_date = utc_date(try_parse_instant("timestamp"))
    lag = F.datediff(F.to_date("dt"), event_date)
    late = F.col("timestamp").isNotNull() & (event_date < F.to_date("dt"))
    return (
        raw.groupBy("dt")
        .agg(
            _rows().alias("rows"),
            F.count_if(late).alias("late_rows"),
            F.max(F.when(late, lag)).alias("max_lag_days"),
        )
        .withColumn("late_pct", percent("late_rows", "rows"))
    )


def retry_copies_by_batch(raw: DataFrame) -> DataFrame:
    """Objects holding one row version more than once, with how many extra copies.

    Versions are told apart only among rows that have a copy; of the others it is enough to know how many there are.
    """
    version = ("object_key", "dt", *RAW_COLUMNS)
    copied = rows_sharing(raw.select(*version), *version).groupBy(*version).agg(_rows().alias("n")).where("n > 1")
    copies = copied.select("object_key", "dt", F.lit(0).cast("bigint").alias("row_count"), (F.col("n") - 1).alias("copies"))
    sizes = raw.groupBy("object_key", "dt").agg(_rows().alias("row_count")).withColumn("copies", F.lit(0).cast("bigint"))
    return (
        sizes.unionByName(copies)
        .groupBy("object_key", "dt")
        .agg(F.sum("row_count").alias("row_count"), F.sum("copies").alias("copies"))
        .where(F.col("copies") > 0)
        .withColumn("distinct_rows", F.col("row_count") - F.col("copies"))
        .select("dt", "object_key", "row_count", "distinct_rows", "copies")
    )


def _desc_instant_key(ts: Column) -> list[Column]:
    # Latest instant first, NULL last, as ascending struct fields.
    return [ts.isNull(), -F.unix_micros(ts)]


def _asc_key(c: Column) -> list[Column]:
    # Smallest first, NULL last, as ascending struct fields (NaN sorts above numbers).
    return [c.isNull(), c]


def conflicting_event_versions(raw: DataFrame, anonymous: str = ANONYMOUS) -> DataFrame:
    """Ids delivered with different contents, and whether keep-earliest and keep-latest disagree.

    Only ids on several rows can have several versions. Their rows are reduced
    to distinct ones per id; the two winners are then found by two struct
    minimums in the same aggregation. A time that is no instant fails the job,
    whatever id it belongs to.
    """
    timed = raw.where(F.col("event_id").isNotNull()).select(*RAW_COLUMNS, parse_instant("timestamp").alias("instant"))
    versions = (
        rows_sharing(timed, "event_id")
        .groupBy(*RAW_COLUMNS, "instant")
        .agg(_rows().alias("n"))
        .withColumn("version", F.struct(*RAW_COLUMNS))
    )
    earliest = F.struct(
        *[k for c in ("timestamp", "user_id", "event_type", "page_path", "device", "duration_seconds") for k in _asc_key(F.col(c))],
        F.col("version"),
    )
    latest = F.struct(
        *_desc_instant_key(F.col("instant")),
        *_asc_key(F.coalesce(F.col("user_id"), F.lit(anonymous))),
        *_asc_key(F.col("event_type")),
        *_asc_key(F.lower("page_path")),
        *_asc_key(F.col("device")),
        *_asc_key(F.col("duration_seconds")),
        F.col("version"),
    )
    return (
        versions.groupBy("event_id")
        .agg(
            _rows().alias("versions"),
            F.sum("n").cast("bigint").alias("rows"),
            F.count_distinct("user_id").alias("users"),
            F.min(earliest).alias("earliest"),
            F.min(latest).alias("latest"),
        )
        .where(F.col("versions") >= 2)
        .select(
            "event_id",
            "versions",
            "rows",
            "users",
            (~F.col("earliest.version").eqNullSafe(F.col("latest.version"))).alias("winners_differ"),
        )
    )


def _row_hash(salt: str) -> Column:
    # Order-free content hash of a row; summed exactly over an object's rows.
    # A hash skips NULLs, so which columns are NULL is hashed too.
    nulls = [F.col(c).isNull() for c in RAW_COLUMNS]
    return F.xxhash64(F.lit(salt), *RAW_COLUMNS, *nulls).cast("decimal(38,0)")


def resent_batches(raw: DataFrame) -> DataFrame:
    """Objects whose rows repeat, as a multiset, an object stored earlier.

    Each object gets an order-free fingerprint (row count and two exact sums
    of 64-bit row hashes). Objects sharing a fingerprint are ordered by
    (received_at, object_key); every later one is a candidate resend of the
    first, and candidates are confirmed by comparing the two multisets of
    rows exactly, so a hash collision can never report a false resend.
    """
    objects = raw.groupBy("object_key", "dt", "received_at").agg(
        _rows().alias("row_count"),
        F.sum(_row_hash("a")).alias("h1"),
        F.sum(_row_hash("b")).alias("h2"),
    )
    same_content = Window.partitionBy("row_count", "h1", "h2").orderBy("received_at", "object_key")
    candidates = (
        objects.withColumn("original_key", F.first("object_key").over(same_content))
        .where(F.col("object_key") != F.col("original_key"))
        .select("object_key", "dt", "received_at", "row_count", "original_key")
    )
    pairs = candidates.select("object_key", "original_key")
    involved = pairs.select(F.explode(F.array("object_key", "original_key")).alias("object_key")).distinct()
    versions = raw.join(involved, "object_key", "left_semi").groupBy("object_key", *RAW_COLUMNS).agg(_rows().alias("n"))
    resend_side = pairs.join(versions, "object_key").select(
        F.col("object_key").alias("pair"), *[F.col(c).alias(f"r_{c}") for c in RAW_COLUMNS], F.col("n").alias("n_resend")
    )
    original_side = (
        pairs.join(versions.withColumnRenamed("object_key", "original_key"), "original_key")
        .select(F.col("object_key").alias("pair"), *[F.col(c).alias(f"o_{c}") for c in RAW_COLUMNS], F.col("n").alias("n_original"))
        .withColumnRenamed("pair", "o_pair")
    )
    on = [F.col("pair") == F.col("o_pair")] + [F.col(f"r_{c}").eqNullSafe(F.col(f"o_{c}")) for c in RAW_COLUMNS]
    compared = resend_side.join(original_side, on, "full_outer").select(
        F.coalesce("pair", "o_pair").alias("object_key"),
        F.coalesce("n_resend", F.lit(0)).alias("n_resend"),
        F.coalesce("n_original", F.lit(0)).alias("n_original"),
    )
    mismatched = compared.where(F.col("n_resend") != F.col("n_original")).select("object_key").distinct()
    return candidates.join(mismatched, "object_key", "left_anti")


def path_case_variants(raw: DataFrame) -> DataFrame:
    """Lower-cased paths that arrive in two or more raw spellings."""
    path = F.col("page_path")
    return (
        raw.where(path.isNotNull())
        .withColumn("lower_path", F.lower(path))
        .groupBy("lower_path")
        .agg(
            F.count_distinct(path).alias("spellings"),
            _rows().alias("rows"),
            F.count_if(path != F.col("lower_path")).alias("upper_rows"),
        )
        .where(F.col("spellings") >= 2)
    )


def user_id_spelling_variants(raw: DataFrame) -> DataFrame:
    """Normalized user ids (spaces trimmed, lower-cased) that arrive in two or more spellings."""
    user = F.col("user_id")
    return (
        raw.where(user.isNotNull())
        .groupBy(F.lower(F.trim(user)).alias("normalized_user_id"))
        .agg(F.count_distinct(user).alias("spellings"), _rows().alias("rows"))
        .where(F.col("spellings") >= 2)
    )


def land_manifest(raw: DataFrame) -> DataFrame:
    """Every stored batch object with its arrival date and row count."""
    return raw.groupBy("dt", "object_key").agg(_rows().alias("row_count"))


def dedup_reconciliation(raw: DataFrame, staging: DataFrame, pageviews_category: str = "primary_category") -> DataFrame:
    """One row of row counts from raw lake through staging, facts, dimensions and mart.

    Two scans: one over raw rows and one over staging. Pageviews are the
    staging rows with an id; users and categories are the distinct values the
    dimensions hold; the mart's pageviews are the facts with a category.
    """
    raw_side = raw.agg(
        _rows().alias("raw_rows"),
        F.count_distinct(F.struct(*RAW_COLUMNS)).alias("distinct_versions"),
        F.count_if(F.col("event_id").isNull()).alias("null_id_rows"),
    )
    has_id = F.col("event_id").isNotNull()
    category = F.lower(F.split_part(F.col("page_path"), F.lit("/"), F.lit(2)))
    model_side = staging.agg(
        _rows().alias("staging_rows"),
        F.count_if(has_id).alias("pageview_rows"),
        F.count_distinct(F.when(has_id, F.col("user_id"))).alias("users"),
        F.count_distinct(F.when(has_id, category)).alias("categories"),
        F.count_if(has_id & category.isNotNull()).alias("mart_pageviews"),
    )
    names = ("raw_rows", "distinct_versions", "null_id_rows", "staging_rows", "pageview_rows", "users", "categories", "mart_pageviews")
    long = raw_side.select(F.inline(F.array(*[F.struct(F.lit(n).alias("k"), F.col(n).alias("v")) for n in names[:3]]))).unionByName(
        model_side.select(F.inline(F.array(*[F.struct(F.lit(n).alias("k"), F.col(n).alias("v")) for n in names[3:]])))
    )
    return long.agg(*[F.max(F.when(F.col("k") == F.lit(n), F.col("v"))).cast("bigint").alias(n) for n in names])
