"""The models: staging, pageview facts, user and page dimensions, the thin
interaction fact and the daily engagement mart.

Each model is a DataFrame -> DataFrame function, so models compose into one
lazy plan (for reports) or are saved one by one (for a refresh).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.functions.expressions import (
    fill_anonymous,
    high_engagement,
    parse_instant,
    path_category,
    surrogate_key,
    utc_date,
)
from trailmark.operators.dedup import keep_earliest_delivery, keep_latest_instant
from trailmark.schemas import (
    ANONYMOUS,
    HIGH_ENGAGEMENT_SECONDS,
    RAW_COLUMNS,
    STAGING_COLUMNS,
)


def clean_events(
    raw: DataFrame,
    anonymous: str = ANONYMOUS,
    null_tokens: tuple[str, ...] = (),
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Type, rename and clean raw rows without deduplicating them.

    The user id falls back to the anonymous token, the path is lower-cased
    (not trimmed) and the timestamp text is parsed as an ISO instant, text
    without offset being UTC; text that does not parse fails the job.
    Columns named in `carry` pass through unchanged after the seven.
    """
    return raw.select(
        F.col("event_id").cast("string").alias("event_id"),
        fill_anonymous("user_id", anonymous, null_tokens).alias("user_id"),
        parse_instant("timestamp").alias("event_timestamp"),
        F.col("event_type").cast("string").alias("event_type"),
        F.lower("page_path").alias("page_path"),
        F.col("device").cast("string").alias("device_type"),
        F.col("duration_seconds").cast("double").alias("duration_seconds"),
        *carry,
    )


def stage_events(raw: DataFrame, anonymous: str = ANONYMOUS, null_tokens: tuple[str, ...] = ()) -> DataFrame:
    """stg_clickstream_events: one cleaned row per event id, earliest delivery first.

    All rows with a NULL id form one group and keep one row. Deduplication
    runs on the raw text, so the winner is the smallest timestamp text, and
    only winners are parsed.
    """
    winners = keep_earliest_delivery(raw.select(*RAW_COLUMNS))
    return clean_events(winners, anonymous, null_tokens)


def build_pageviews(
    staging: DataFrame, threshold: float = HIGH_ENGAGEMENT_SECONDS, assume_unique: bool = False
) -> DataFrame:
    """fct_pageviews: staging rows with an id, the engagement flag and the page category.

    Every event type is kept. The latest instant per id is kept; a caller that
    built staging itself knows ids are already unique and can skip that step
    (and its shuffle) with assume_unique.
    """
    facts = staging.where(F.col("event_id").isNotNull()).select(*STAGING_COLUMNS)
    if not assume_unique:
        facts = keep_latest_instant(facts)
    return facts.withColumns(
        {
            "is_high_engagement": high_engagement("duration_seconds", threshold),
            "primary_category": path_category("page_path"),
        }
    )


def build_dim_users(pageviews: DataFrame) -> DataFrame:
    """dim_users: one lifetime profile per user id.

    Partial aggregation before the shuffle keeps a user with a large share of
    all rows (all anonymous traffic is one user) to one row per map task.
    """
    return (
        pageviews.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min("event_timestamp").alias("first_seen_at"),
            F.max("event_timestamp").alias("last_seen_at"),
            F.count(F.lit(1)).alias("total_lifetime_interactions"),
        )
        .select(
            surrogate_key("user_id").alias("user_key"),
            "user_id",
            "first_seen_at",
            "last_seen_at",
            "total_lifetime_interactions",
        )
    )


def build_dim_pages(pageviews: DataFrame) -> DataFrame:
    """dim_pages: one row per distinct non-NULL category, with key and display label."""
    return (
        pageviews.where(F.col("primary_category").isNotNull())
        .select("primary_category")
        .distinct()
        .select(
            surrogate_key("primary_category").alias("page_key"),
            "primary_category",
            F.upper("primary_category").alias("primary_category_display"),
        )
    )


def build_user_interactions(pageviews: DataFrame) -> DataFrame:
    """fct_user_interactions: hashed keys, instant, UTC date and flag per pageview; no lookups."""
    return pageviews.select(
        surrogate_key("event_id").alias("interaction_key"),
        surrogate_key("user_id").alias("user_key"),
        surrogate_key("primary_category").alias("page_key"),
        "event_timestamp",
        utc_date("event_timestamp").alias("interaction_date"),
        "is_high_engagement",
    )


# Interactions with their site section. Where the page dimension is too large to
# broadcast, rows with equal keys meet in one task, and a few sections have most
# of the interactions; so each section is dealt out in 16 shares.
SECTION_JOIN_SQL = """
FROM {interactions} AS f
INNER JOIN (SELECT page_key, primary_category_display, EXPLODE(SEQUENCE(0, 15)) AS share FROM {pages}) AS p
    ON f.page_key = p.page_key AND PMOD(XXHASH64(f.user_key, f.event_timestamp), 16) = p.share
"""

# The daily engagement mart over an interaction fact and a page dimension.
# The percentage is the double ratio times 100, rounded to two places by
# rounding 100 times it to a whole number (halves away from zero).
DAILY_ENGAGEMENT_SQL = (
    """
SELECT
    f.interaction_date AS event_date,
    p.primary_category_display AS primary_category,
    COUNT(*) AS total_pageviews,
    COUNT(DISTINCT f.user_key) AS unique_visitors,
    COUNT_IF(f.is_high_engagement) AS high_engagement_pageviews,
    ROUND(CAST(COUNT_IF(f.is_high_engagement) AS DOUBLE) / NULLIF(COUNT(*), 0) * 100 * 100, 0) / 100
        AS high_engagement_pct"""
    + SECTION_JOIN_SQL
    + """GROUP BY f.interaction_date, p.primary_category_display
"""
)

# Report order: newest day first (NULL day last), then the busiest section.
MART_ORDER_SQL = "ORDER BY event_date DESC NULLS LAST, total_pageviews DESC, primary_category"


def daily_engagement(interactions: DataFrame, pages: DataFrame, ordered: bool = True) -> DataFrame:
    """mart_daily_engagement as a DataFrame over any interaction fact and page dimension.

    ordered=False leaves out the final sort, for plans that join or compare marts.
    """
    query = DAILY_ENGAGEMENT_SQL + (MART_ORDER_SQL if ordered else "")
    return interactions.sparkSession.sql(query, interactions=interactions, pages=pages)


def pageviews_from_raw(raw: DataFrame) -> DataFrame:
    """fct_pageviews straight from raw rows, as one lazy plan."""
    return build_pageviews(stage_events(raw), assume_unique=True)
