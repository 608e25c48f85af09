"""Engagement reports over the pageview facts.

Each report takes fct_pageviews (or the joined interaction facts) as a
DataFrame and is one aggregation plan. Aggregations run partially in every map
task before their shuffle, so a user or day holding a large share of all rows
reaches the shuffle as one row per task. Per-user steps first reduce events
to distinct (user, day) pairs, which bounds every user's group by the number
of days before any window runs over it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmark.functions.expressions import (
    path_segment,
    percent,
    surrogate_key,
    utc_date,
    utc_hour,
    week_start,
)
from trailmark.schemas import ADD_TO_CART, ANONYMOUS, CHECKOUT_SUCCESS, CLICK_SIGNUP, PAGE_VIEW

# Sketch size for distinct-visitor estimates: 2^12 registers give a relative
# standard error of about 1.6%; small groups are counted exactly.
HLL_LG_CONFIG_K = 12

# Relative rank accuracy of approximate quantiles (1 / 10000 of the group).
QUANTILE_ACCURACY = 10_000


def _flag(name: str = "is_high_engagement"):
    return F.count_if(F.col(name))


def _with_date(pageviews: DataFrame) -> DataFrame:
    return pageviews.withColumn("event_date", utc_date("event_timestamp"))


def duration_anomalies(pageviews: DataFrame) -> DataFrame:
    """Daily counts of missing, NaN, negative, zero and over-an-hour dwell times."""
    d = F.col("duration_seconds")
    return (
        _with_date(pageviews)
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(d.isNull()).alias("null_duration"),
            F.count_if(F.isnan(d)).alias("nan_duration"),
            F.count_if(~F.isnan(d) & (d < 0)).alias("negative_duration"),
            F.count_if(d == 0).alias("zero_duration"),
            F.count_if(~F.isnan(d) & (d > 3600)).alias("over_hour"),
        )
    )


def daily_event_type_counts(pageviews: DataFrame) -> DataFrame:
    """Events, distinct users and engaged events per UTC day and exact event type."""
    return (
        _with_date(pageviews)
        .groupBy("event_date", "event_type")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("user_id").alias("users"),
            _flag().alias("high_engagement_events"),
        )
    )


def daily_device_engagement(pageviews: DataFrame) -> DataFrame:
    """Pageviews, exact distinct visitors and engaged share per UTC day and device type."""
    return (
        _with_date(pageviews)
        .groupBy("event_date", "device_type")
        .agg(
            F.count(F.lit(1)).alias("pageviews"),
            F.count_distinct("user_id").alias("unique_visitors"),
            _flag().alias("high_engagement_pageviews"),
        )
        .withColumn("high_engagement_pct", percent("high_engagement_pageviews", "pageviews"))
    )


def hourly_traffic(pageviews: DataFrame) -> DataFrame:
    """Events, distinct users and engaged events per UTC hour."""
    return (
        pageviews.withColumn("hour_start", utc_hour("event_timestamp"))
        .groupBy("hour_start")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("user_id").alias("users"),
            _flag().alias("high_engagement_events"),
        )
    )


def section_facts(pageviews: DataFrame) -> DataFrame:
    """Pageviews with a category, keyed as the interaction fact joined to dim_pages.

    dim_pages holds exactly the distinct non-NULL categories of the same
    facts, so that inner join keeps the facts with a category and maps each
    to its upper-case label; computing the label in place gives the same rows
    without the join and its shuffle.
    """
    return pageviews.where(F.col("primary_category").isNotNull()).select(
        utc_date("event_timestamp").alias("interaction_date"),
        F.upper("primary_category").alias("primary_category_display"),
        surrogate_key("user_id").alias("user_key"),
        "is_high_engagement",
    )


def category_lifetime_engagement(pageviews: DataFrame) -> DataFrame:
    """Views, distinct visitors, engagement and active date range per display category."""
    return (
        section_facts(pageviews)
        .groupBy(F.col("primary_category_display").alias("primary_category"))
        .agg(
            F.count(F.lit(1)).alias("pageviews"),
            F.count_distinct("user_key").alias("unique_visitors"),
            _flag().alias("high_engagement_pageviews"),
            F.min("interaction_date").alias("first_date"),
            F.max("interaction_date").alias("last_date"),
        )
        .select(
            "primary_category",
            "pageviews",
            "unique_visitors",
            "high_engagement_pageviews",
            percent("high_engagement_pageviews", "pageviews").alias("high_engagement_pct"),
            "first_date",
            "last_date",
        )
    )


def weekly_engagement_rollup(pageviews: DataFrame) -> DataFrame:
    """Weekly (Monday-based) engagement per display category, distinct visitors over the week."""
    return (
        section_facts(pageviews)
        .groupBy(
            week_start("interaction_date").alias("week_start"),
            F.col("primary_category_display").alias("primary_category"),
        )
        .agg(
            F.count(F.lit(1)).alias("pageviews"),
            F.count_distinct("user_key").alias("unique_visitors"),
            _flag().alias("high_engagement_pageviews"),
        )
        .withColumn("high_engagement_pct", percent("high_engagement_pageviews", "pageviews"))
    )


def rolling_active_visitors(pageviews: DataFrame, windows: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Exact distinct visitors of the last 1, 7 and 30 days, for every day, per section and for the whole site.

    The whole site has no section (NULL). `windows` are lengths in days, the
    longest last; a day is left out if that one holds no visitor, and so are
    days after the latest event. Facts without a date don't count.

    A visitor is counted once per stretch of days on which a window holds
    them: one more when it begins, one less when it ends. These changes add up
    in every map task, and running totals over them give each day's count, so
    no row is repeated for the days of a window.
    """
    names = [f"visitors_{days}d" for days in windows]
    facts = section_facts(pageviews).where(F.col("interaction_date").isNotNull())
    sections = F.explode(F.array("primary_category_display", F.lit(None))).alias("primary_category")
    visits = facts.select("user_key", "interaction_date", sections)
    active = visits.groupBy("user_key", "primary_category").agg(F.sort_array(F.collect_set("interaction_date")).alias("days"))

    def change(day: Column, amounts: list[int]) -> Column:
        return F.struct(day.alias("day"), *(F.lit(n).cast("long").alias(name) for n, name in zip(amounts, names, strict=True)))

    def changes(day: Column, place: Column) -> Column:
        following = F.get("days", place + 1)
        ends = [
            change(F.least(F.date_add(day, length), following), [-(length == other) for other in windows])
            for length in windows
        ]
        return F.array(change(day, [1] * len(windows)), *ends)

    by_day = (
        active.select("primary_category", F.inline(F.flatten(F.transform("days", changes))))
        .groupBy("primary_category", "day")
        .agg(*(F.sum(name).alias(name) for name in names))
    )
    latest = facts.agg(F.max("interaction_date").alias("latest"))
    in_order = Window.partitionBy("primary_category").orderBy("day")
    totals = by_day.select(
        "primary_category",
        "day",
        F.lead("day").over(in_order).alias("next_day"),
        *(F.sum(name).over(in_order).alias(name) for name in names),
    )
    # Between two changes the totals stay as they are; the last change always brings them to zero.
    held = totals.where(F.col(names[-1]) > 0)
    every_day = F.explode(F.sequence("day", F.date_sub("next_day", 1))).alias("as_of_date")
    return held.select(every_day, "primary_category", *names).where(F.col("as_of_date") <= latest.scalar())


def user_engagement_profile(pageviews: DataFrame) -> DataFrame:
    """Views, engaged views, sections visited, active days and first/last seen per user."""
    return (
        _with_date(pageviews)
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("pageviews"),
            _flag().alias("high_engagement_pageviews"),
            F.count_distinct("primary_category").alias("categories"),
            F.count_distinct("event_date").alias("active_days"),
            F.min("event_timestamp").alias("first_seen_at"),
            F.max("event_timestamp").alias("last_seen_at"),
        )
    )


def daily_active_users(pageviews: DataFrame, anonymous: str = ANONYMOUS) -> DataFrame:
    """Events, distinct users and distinct named users per UTC day."""
    return (
        _with_date(pageviews)
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("user_id").alias("active_users"),
            F.count_distinct(F.when(F.col("user_id") != F.lit(anonymous), F.col("user_id"))).alias("named_users"),
        )
    )


def active_user_days(pageviews: DataFrame) -> DataFrame:
    """Distinct (user_id, event_date) pairs of events with a time, with each user's first date."""
    pairs = (
        pageviews.where(F.col("event_timestamp").isNotNull())
        .select("user_id", utc_date("event_timestamp").alias("event_date"))
        .distinct()
    )
    return pairs.withColumn("first_date", F.min("event_date").over(Window.partitionBy("user_id")))


def new_vs_returning_daily(pageviews: DataFrame) -> DataFrame:
    """Active users per day split into first-seen-that-day and returning."""
    return (
        active_user_days(pageviews)
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("active_users"),
            F.count_if(F.col("event_date") == F.col("first_date")).alias("new_users"),
        )
        .withColumn("returning_users", F.col("active_users") - F.col("new_users"))
    )


def retention_cohorts(pageviews: DataFrame) -> DataFrame:
    """Users of each first-active-date cohort active again N days later."""
    counts = (
        active_user_days(pageviews)
        .select(
            F.col("first_date").alias("cohort_date"),
            F.datediff("event_date", "first_date").alias("day_offset"),
        )
        .groupBy("cohort_date", "day_offset")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    cohort = Window.partitionBy("cohort_date")
    return counts.withColumn(
        "cohort_size", F.max(F.when(F.col("day_offset") == 0, F.col("users"))).over(cohort)
    )


def conversion_funnel_daily(pageviews: DataFrame) -> DataFrame:
    """Distinct users per UTC day who viewed, added to cart, signed up and bought."""
    t = F.col("event_type")
    per_user = (
        _with_date(pageviews)
        .groupBy("event_date", "user_id")
        .agg(
            F.bool_or(t == F.lit(PAGE_VIEW)).alias("viewed"),
            F.bool_or(t == F.lit(ADD_TO_CART)).alias("carted"),
            F.bool_or(t == F.lit(CLICK_SIGNUP)).alias("signed_up"),
            F.bool_or(t == F.lit(CHECKOUT_SUCCESS)).alias("bought"),
        )
    )
    return per_user.groupBy("event_date").agg(
        F.count_if("viewed").alias("viewers"),
        F.count_if("carted").alias("carters"),
        F.count_if("signed_up").alias("signups"),
        F.count_if("bought").alias("buyers"),
        F.count_if(F.col("viewed") & F.col("bought")).alias("viewers_who_bought"),
    )


def anonymous_share_daily(pageviews: DataFrame, anonymous: str = ANONYMOUS) -> DataFrame:
    """Share of each UTC day's events from visitors without a user id."""
    return (
        _with_date(pageviews)
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("user_id") == F.lit(anonymous)).alias("anonymous_events"),
        )
        .withColumn("anonymous_pct", percent("anonymous_events", "events"))
    )


def top_pages_daily(pageviews: DataFrame, k: int = 10) -> DataFrame:
    """The k most viewed paths of each UTC day (ties by path), with distinct visitors.

    The rank filter sits next to its window, so Spark keeps a partial top-k
    per day in every task before the shuffle.
    """
    per_path = (
        pageviews.where(F.col("event_timestamp").isNotNull() & F.col("page_path").isNotNull())
        .withColumn("event_date", utc_date("event_timestamp"))
        .groupBy("event_date", "page_path")
        .agg(F.count(F.lit(1)).alias("pageviews"), F.count_distinct("user_id").alias("unique_visitors"))
    )
    by_views = Window.partitionBy("event_date").orderBy(F.desc("pageviews"), F.asc("page_path"))
    return (
        per_path.withColumn("rank", F.row_number().over(by_views))
        .where(F.col("rank") <= k)
        .select("event_date", "rank", "page_path", "pageviews", "unique_visitors")
    )


def product_page_engagement(pageviews: DataFrame, category: str = "product") -> DataFrame:
    """Views, visitors, engaged views and cart additions per product page."""
    return (
        pageviews.where(F.col("primary_category") == F.lit(category))
        .withColumn("product_ref", path_segment("page_path", 3))
        .where(F.col("product_ref") != F.lit(""))
        .groupBy("product_ref")
        .agg(
            F.count(F.lit(1)).alias("pageviews"),
            F.count_distinct("user_id").alias("unique_visitors"),
            _flag().alias("high_engagement_pageviews"),
            F.count_if(F.col("event_type") == F.lit(ADD_TO_CART)).alias("cart_adds"),
        )
    )


def landing_page_report(pageviews: DataFrame) -> DataFrame:
    """Landing section of every user (earliest event, ties by event id) and how many bought."""
    per_user = (
        pageviews.where(F.col("event_timestamp").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min(F.struct("event_timestamp", "event_id", "primary_category")).alias("first_event"),
            F.bool_or(F.col("event_type") == F.lit(CHECKOUT_SUCCESS)).alias("bought"),
        )
    )
    return (
        per_user.groupBy(F.col("first_event.primary_category").alias("landing_category"))
        .agg(F.count(F.lit(1)).alias("users"), F.count_if("bought").alias("buyers"))
    )


def daily_visitor_sketches(pageviews: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """One mergeable distinct-visitor sketch per (day, display category), with exact pageviews."""
    return (
        section_facts(pageviews)
        .groupBy(
            F.col("interaction_date").alias("event_date"),
            F.col("primary_category_display").alias("primary_category"),
        )
        .agg(
            F.count(F.lit(1)).alias("total_pageviews"),
            F.hll_sketch_agg("user_key", lg_config_k).alias("visitor_sketch"),
        )
    )


def approx_daily_unique_visitors(pageviews: DataFrame, error: float = 0.015) -> DataFrame:
    """Daily mart groups with exact pageviews and distinct visitors estimated within a relative standard error.

    The estimate depends on the set of visitors alone, not on the order or partitioning of the rows.
    """
    return (
        section_facts(pageviews)
        .groupBy(F.col("interaction_date").alias("event_date"), F.col("primary_category_display").alias("primary_category"))
        .agg(F.count(F.lit(1)).alias("total_pageviews"), F.approx_count_distinct("user_key", error).alias("approx_unique_visitors"))
    )


def approx_weekly_visitors_rollup(sketches: DataFrame) -> DataFrame:
    """Weekly distinct visitors per category by merging the daily sketches (no event rescan)."""
    return (
        sketches.groupBy(week_start("event_date").alias("week_start"), "primary_category")
        .agg(
            F.sum("total_pageviews").cast("bigint").alias("total_pageviews"),
            F.hll_union_agg("visitor_sketch").alias("visitor_sketch"),
        )
        .select(
            "week_start",
            "primary_category",
            "total_pageviews",
            F.hll_sketch_estimate("visitor_sketch").alias("approx_unique_visitors"),
        )
    )


def approx_duration_quantiles(pageviews: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 95th percentile of dwell time per display category."""
    d = F.col("duration_seconds")
    return (
        pageviews.where(F.col("primary_category").isNotNull() & d.isNotNull() & ~F.isnan(d))
        .groupBy(F.upper("primary_category").alias("primary_category"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.percentile_approx(d, 0.5, accuracy).alias("p50_duration"),
            F.percentile_approx(d, 0.95, accuracy).alias("p95_duration"),
        )
    )
