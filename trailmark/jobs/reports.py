"""Report jobs: each reads the source tables under `root` and returns one report.

Reports over pageviews build fct_pageviews from the whole lake in the same
lazy plan (scan, deduplicate, clean, aggregate) without saving anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmark.plans import audits, gateway, reports, visits
from trailmark.plans.models import pageviews_from_raw, stage_events
from trailmark.sources.tables import read_gateway_requests, read_raw_events, read_raw_rows


def _pageviews(spark: SparkSession, root: str) -> DataFrame:
    return pageviews_from_raw(read_raw_rows(spark, root))


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits of every user, separated by 30 minutes of inactivity."""
    return visits.user_sessions(_pageviews(spark, root))


def section_flow(spark: SparkSession, root: str) -> DataFrame:
    """Steps between site sections within visits, and the sections from which visitors leave."""
    return visits.section_flow(_pageviews(spark, root))


def duration_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts of suspicious dwell times."""
    return reports.duration_anomalies(_pageviews(spark, root))


def daily_event_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events, users and engaged events per day and event type."""
    return reports.daily_event_type_counts(_pageviews(spark, root))


def daily_device_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Daily engagement per device type."""
    return reports.daily_device_engagement(_pageviews(spark, root))


def hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Events and distinct users per UTC hour."""
    return reports.hourly_traffic(_pageviews(spark, root))


def category_lifetime_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime engagement per site section."""
    return reports.category_lifetime_engagement(_pageviews(spark, root))


def user_engagement_profile(spark: SparkSession, root: str) -> DataFrame:
    """Engagement profile per user."""
    return reports.user_engagement_profile(_pageviews(spark, root))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active and named users per day."""
    return reports.daily_active_users(_pageviews(spark, root))


def new_vs_returning_daily(spark: SparkSession, root: str) -> DataFrame:
    """New and returning users per day."""
    return reports.new_vs_returning_daily(_pageviews(spark, root))


def retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Daily retention by first-active-date cohort."""
    return reports.retention_cohorts(_pageviews(spark, root))


def conversion_funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily purchase funnel by distinct users."""
    return reports.conversion_funnel_daily(_pageviews(spark, root))


def anonymous_share_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of anonymous events."""
    return reports.anonymous_share_daily(_pageviews(spark, root))


def top_pages_daily(spark: SparkSession, root: str) -> DataFrame:
    """Ten most viewed paths per day."""
    return reports.top_pages_daily(_pageviews(spark, root))


def product_page_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Engagement per product page."""
    return reports.product_page_engagement(_pageviews(spark, root))


def weekly_engagement_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Weekly engagement per site section, exact distinct visitors."""
    return reports.weekly_engagement_rollup(_pageviews(spark, root))


def rolling_active_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors of the last 1, 7 and 30 days, for every day and section."""
    return reports.rolling_active_visitors(_pageviews(spark, root))


def landing_page_report(spark: SparkSession, root: str) -> DataFrame:
    """Landing sections and how many of their users bought."""
    return reports.landing_page_report(_pageviews(spark, root))


def approx_daily_unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Daily mart with estimated distinct visitors."""
    return reports.approx_daily_unique_visitors(_pageviews(spark, root))


def approx_weekly_visitors_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Weekly distinct visitors by merging per-day sketches."""
    return reports.approx_weekly_visitors_rollup(reports.daily_visitor_sketches(_pageviews(spark, root)))


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile dwell time per section."""
    return reports.approx_duration_quantiles(_pageviews(spark, root))


def check_unique_raw(spark: SparkSession, root: str) -> DataFrame:
    """Event ids delivered more than once."""
    return audits.check_unique_raw(read_raw_events(spark, root))


def raw_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """NULL values per raw column."""
    return audits.raw_null_counts(read_raw_rows(spark, root))


def check_accepted_devices_raw(spark: SparkSession, root: str) -> DataFrame:
    """Raw device values outside the accepted set."""
    return audits.check_accepted_devices_raw(read_raw_rows(spark, root))


def unparseable_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose time text would fail staging."""
    return audits.unparseable_timestamps(read_raw_events(spark, root))


def arrival_lag_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows per whole-day delivery delay."""
    return audits.arrival_lag_distribution(read_raw_events(spark, root))


def late_rows_by_arrival_date(spark: SparkSession, root: str) -> DataFrame:
    """Late rows per arrival date."""
    return audits.late_rows_by_arrival_date(read_raw_events(spark, root))


def retry_copies_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Batches holding exact retry copies."""
    return audits.retry_copies_by_batch(read_raw_events(spark, root))


def conflicting_event_versions(spark: SparkSession, root: str) -> DataFrame:
    """Ids delivered with different contents and whether the two dedup rules disagree."""
    return audits.conflicting_event_versions(read_raw_rows(spark, root))


def resent_batches(spark: SparkSession, root: str) -> DataFrame:
    """Batches stored twice."""
    return audits.resent_batches(read_raw_events(spark, root))


def path_case_variants(spark: SparkSession, root: str) -> DataFrame:
    """Paths arriving in several letter cases."""
    return audits.path_case_variants(read_raw_rows(spark, root))


def user_id_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """User ids arriving in several spellings."""
    return audits.user_id_spelling_variants(read_raw_rows(spark, root))


def land_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every stored batch object with arrival date and row count."""
    return audits.land_manifest(read_raw_events(spark, root))


def dedup_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Row counts from raw lake through staging, facts, dimensions and mart."""
    raw = read_raw_rows(spark, root)
    return audits.dedup_reconciliation(raw, stage_events(raw))


def gateway_daily_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Requests, bytes and stored objects per day, method and status."""
    return gateway.gateway_daily_outcomes(read_gateway_requests(spark, root))


def batch_size_vs_payload(spark: SparkSession, root: str) -> DataFrame:
    """Payload bytes against stored rows for every logged object."""
    return gateway.batch_size_vs_payload(read_gateway_requests(spark, root), read_raw_events(spark, root))


def orphan_objects(spark: SparkSession, root: str) -> DataFrame:
    """Objects only in the lake or only in the log."""
    return gateway.orphan_objects(read_gateway_requests(spark, root), read_raw_events(spark, root))
