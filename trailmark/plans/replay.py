"""Late data: how arrivals change the models over time.

`mart_as_of` answers "what did the daily mart look like after each arrival
date?" without rebuilding it once per date. For every event id it finds the
arrival dates at which its staging winner changes (a later delivery with a
smaller timestamp text takes over), which gives each winning version an
interval of arrival dates during which it is in staging. The mart counts are
then step functions of the arrival date: pageviews and engaged views change by
+1/-1 at interval ends, and a visitor counts while at least one of their
versions in the group is live. Only the change points are aggregated; each
constant stretch is finally spread over the arrival dates it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmark.functions.expressions import (
    date_text,
    high_engagement,
    parse_instant,
    path_category,
    percent,
    utc_date,
)
from trailmark.operators.dedup import earliest_delivery, keep_first
from trailmark.plans.incremental import daily_mart_rows
from trailmark.plans.models import stage_events
from trailmark.schemas import ANONYMOUS, RAW_COLUMNS

_KEY_FIELDS = ("timestamp", "user_id", "event_type", "page_path", "device", "duration_seconds")


def _ordering_key() -> F.Column:
    # The staging order as one comparable value: NULLs last, NaN above numbers.
    parts = []
    for c in _KEY_FIELDS:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*parts)


def winner_intervals(raw: DataFrame) -> DataFrame:
    """Every staging winner of a non-NULL id with the arrival dates it is live for.

    Returns the seven raw columns with valid_from (the arrival date that made
    it the winner) and valid_to (the arrival date that replaced it, NULL while
    it still wins), both as dates.
    """
    per_date = keep_first(
        raw.where(F.col("event_id").isNotNull()).select(*RAW_COLUMNS, "dt"), ["event_id", "dt"], earliest_delivery()
    ).withColumn("key", _ordering_key())
    by_arrival = Window.partitionBy("event_id").orderBy("dt")
    earlier_best = F.min("key").over(by_arrival.rowsBetween(Window.unboundedPreceding, -1))
    winners = per_date.withColumn("earlier_best", earlier_best).where(
        F.col("earlier_best").isNull() | (F.col("key") < F.col("earlier_best"))
    )
    return winners.select(
        *RAW_COLUMNS,
        F.to_date("dt").alias("valid_from"),
        F.lead(F.to_date("dt")).over(by_arrival).alias("valid_to"),
    )


def mart_as_of(raw: DataFrame, anonymous: str = ANONYMOUS) -> DataFrame:
    """The daily engagement mart as refreshed after each arrival date, for every arrival date."""
    versions = winner_intervals(raw)
    category = path_category(F.lower("page_path"))
    live = versions.where(category.isNotNull()).select(
        utc_date(parse_instant("timestamp")).alias("event_date"),
        F.upper(category).alias("primary_category"),
        F.coalesce("user_id", F.lit(anonymous)).alias("user_id"),
        high_engagement("duration_seconds").cast("int").alias("high"),
        "valid_from",
        "valid_to",
    )
    group = ["event_date", "primary_category"]
    starts = live.select(*group, "user_id", "high", F.col("valid_from").alias("point"), F.lit(1).alias("d"))
    ends = live.where(F.col("valid_to").isNotNull()).select(
        *group, "user_id", "high", F.col("valid_to").alias("point"), F.lit(-1).alias("d")
    )
    per_user = (
        starts.unionByName(ends)
        .groupBy(*group, "user_id", "point")
        .agg(F.sum("d").alias("d_views"), F.sum(F.col("d") * F.col("high")).alias("d_high"))
    )
    user_line = Window.partitionBy(*group, "user_id").orderBy("point")
    present = F.sum("d_views").over(user_line.rowsBetween(Window.unboundedPreceding, 0)) > 0
    per_user = per_user.withColumn("present", present.cast("int")).withColumn(
        "d_visitors", F.col("present") - F.coalesce(F.lag("present").over(user_line), F.lit(0))
    )
    per_group = per_user.groupBy(*group, "point").agg(
        F.sum("d_views").alias("d_views"), F.sum("d_high").alias("d_high"), F.sum("d_visitors").alias("d_visitors")
    )
    group_line = Window.partitionBy(*group).orderBy("point")
    running = group_line.rowsBetween(Window.unboundedPreceding, 0)
    segments = per_group.select(
        *group,
        F.col("point").alias("seg_from"),
        F.lead("point").over(group_line).alias("seg_to"),
        F.sum("d_views").over(running).cast("bigint").alias("total_pageviews"),
        F.sum("d_visitors").over(running).cast("bigint").alias("unique_visitors"),
        F.sum("d_high").over(running).cast("bigint").alias("high_engagement_pageviews"),
    ).where(F.col("total_pageviews") > 0)
    # Arrival dates are one per day of history.
    as_of_dates = raw.select(F.to_date("dt").alias("as_of")).distinct()
    last = as_of_dates.agg(F.max("as_of")).first()[0]
    spread = segments.withColumn(
        "as_of",
        F.explode(F.sequence("seg_from", F.coalesce(F.date_sub("seg_to", 1), F.lit(last)))),
    )
    return spread.join(as_of_dates, "as_of").select(
        date_text("as_of").alias("as_of_dt"),
        *group,
        "total_pageviews",
        "unique_visitors",
        "high_engagement_pageviews",
        percent("high_engagement_pageviews", "total_pageviews").alias("high_engagement_pct"),
    )


def compare_marts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Groups whose counts differ between two marts, or that exist in one only.

    Groups are matched NULL-safe, so a NULL event date is a group of its own.
    """
    b = before.select(
        F.col("event_date").alias("b_date"),
        F.col("primary_category").alias("b_cat"),
        F.col("total_pageviews").alias("pageviews_before"),
        F.col("unique_visitors").alias("visitors_before"),
        F.col("high_engagement_pageviews").alias("high_before"),
    )
    a = after.select(
        F.col("event_date").alias("a_date"),
        F.col("primary_category").alias("a_cat"),
        F.col("total_pageviews").alias("pageviews_after"),
        F.col("unique_visitors").alias("visitors_after"),
        F.col("high_engagement_pageviews").alias("high_after"),
    )
    on = F.col("b_date").eqNullSafe(F.col("a_date")) & F.col("b_cat").eqNullSafe(F.col("a_cat"))
    joined = b.join(a, on, "full_outer")
    changed = (
        ~F.col("pageviews_before").eqNullSafe(F.col("pageviews_after"))
        | ~F.col("visitors_before").eqNullSafe(F.col("visitors_after"))
        | ~F.col("high_before").eqNullSafe(F.col("high_after"))
    )
    return joined.where(changed).select(
        F.when(F.col("b_cat").isNotNull(), F.col("b_date")).otherwise(F.col("a_date")).alias("event_date"),
        F.coalesce("b_cat", "a_cat").alias("primary_category"),
        "pageviews_before",
        "pageviews_after",
        "visitors_before",
        "visitors_after",
        "high_before",
        "high_after",
    )


def late_data_effect(raw: DataFrame, cutoff: str) -> DataFrame:
    """Mart groups changed by rows arriving on or after `cutoff`: before vs full rebuild."""
    before = daily_mart_rows(stage_events(raw.where(F.col("dt") < F.lit(cutoff)).select(*RAW_COLUMNS)))
    after = daily_mart_rows(stage_events(raw.select(*RAW_COLUMNS)))
    return compare_marts(before, after)
