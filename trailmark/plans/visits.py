"""Visits: a user's events in time order, cut where the user was inactive.

All anonymous traffic is one user, so no step puts all events of a user in one
group. Events are first cut into visits within each user and UTC hour. An hour
holds at most two such parts of a user's visits when the gap is 30 minutes, and
only these parts are then put in order for each user and joined across hours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmark.functions.expressions import utc_hour
from trailmark.schemas import CHECKOUT_SUCCESS

GAP_MINUTES = 30


def number_visits(rows: DataFrame, keys: Sequence[str], first: str, last: str, gap_minutes: int) -> DataFrame:
    """Number the visits within each group of `keys`.

    `first` and `last` name the structs of a row's first and last event, whose
    leading fields (event_timestamp, event_id) order the rows. A row that begins
    more than the gap after the end of the row before it starts a new visit.
    """
    window = Window.partitionBy(*keys).orderBy(first)
    idle_until = F.lag(f"{last}.event_timestamp").over(window) + F.make_dt_interval(mins=F.lit(gap_minutes))
    starts = rows.withColumn("starts_visit", F.col(f"{first}.event_timestamp") > idle_until)
    return starts.withColumn("visit", F.count_if("starts_visit").over(window)).drop("starts_visit")


def hourly_parts(pageviews: DataFrame, gap_minutes: int) -> DataFrame:
    """Pageviews that have an instant, numbered by visit within their user and hour."""
    events = pageviews.where(F.col("event_timestamp").isNotNull()).select(
        "user_id",
        utc_hour("event_timestamp").alias("hour"),
        F.struct("event_timestamp", "event_id", "primary_category").alias("event"),
        "is_high_engagement",
        (F.col("event_type") == F.lit(CHECKOUT_SUCCESS)).alias("purchased"),
    )
    return number_visits(events, ["user_id", "hour"], "event", "event", gap_minutes)


def user_sessions(pageviews: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per visit with its times, size, entry and exit section, and whether it led to a purchase."""
    parts = (
        hourly_parts(pageviews, gap_minutes)
        .groupBy("user_id", "hour", "visit")
        .agg(
            F.min("event").alias("first"),
            F.max("event").alias("last"),
            F.count(F.lit(1)).alias("events"),
            F.count_if("is_high_engagement").alias("high_engagement_events"),
            F.bool_or("purchased").alias("purchased"),
        )
    )
    visits = (
        number_visits(parts, ["user_id"], "first", "last", gap_minutes)
        .groupBy("user_id", "visit")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("events").alias("events"),
            F.sum("high_engagement_events").alias("high_engagement_events"),
            F.bool_or("purchased").alias("purchased"),
        )
    )
    return visits.select(
        "user_id",
        F.col("first.event_timestamp").alias("started_at"),
        F.col("last.event_timestamp").alias("ended_at"),
        "events",
        "high_engagement_events",
        F.col("first.primary_category").alias("entry_category"),
        F.col("last.primary_category").alias("exit_category"),
        F.coalesce("purchased", F.lit(False)).alias("purchased"),
    )


def section_flow(pageviews: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Steps from section to section within visits; a step to NULL leaves the site.

    Events without a section keep a visit going but are no steps themselves.
    """
    events = hourly_parts(pageviews, gap_minutes).withColumn("section", F.col("event.primary_category"))
    in_section = F.when(F.col("section").isNotNull(), F.col("event"))
    within = Window.partitionBy("user_id", "hour", "visit").orderBy("event")
    inner = (
        events.where(F.col("section").isNotNull())
        .select("user_id", F.col("section").alias("from_category"), F.lead("section").over(within).alias("to_category"))
        .where(F.col("to_category").isNotNull())
        .groupBy("user_id", "from_category", "to_category")
        .agg(F.count(F.lit(1)).alias("steps"))
    )
    parts = events.groupBy("user_id", "hour", "visit").agg(
        F.min("event").alias("first"),
        F.max("event").alias("last"),
        F.min(in_section).alias("entry"),
        F.max(in_section).alias("exit"),
    )
    onward = F.lead("entry.primary_category").over(Window.partitionBy("user_id", "visit").orderBy("first"))
    between = (
        number_visits(parts, ["user_id"], "first", "last", gap_minutes)
        .where(F.col("entry").isNotNull())
        .select("user_id", F.col("exit.primary_category").alias("from_category"), onward.alias("to_category"), F.lit(1).alias("steps"))
    )
    return (
        inner.unionByName(between)
        .groupBy("user_id", "from_category", "to_category")
        .agg(F.sum("steps").alias("steps"))
        .groupBy("from_category", "to_category")
        .agg(F.sum("steps").alias("steps"), F.count(F.lit(1)).alias("users"))
    )
