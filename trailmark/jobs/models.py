"""Jobs that build and save the models from the landed lake under `root`.

Every job takes a SparkSession and the folder holding the source tables and
returns a DataFrame. Saved tables go to a versioned folder in the session's
shared workspace and are registered in the catalog under their model names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.operators.dedup import keep_earliest_delivery, keep_latest_instant
from trailmark.operators.quality import REPORT_SCHEMA, enforce, quality_report
from trailmark.plans import models
from trailmark.plans.catalog import publish_table
from trailmark.plans.model_store import ModelStore
from trailmark.plans.refresh import audit_gated_refresh, audit_stopped_refresh, rebuild_mart, refresh, save_staging
from trailmark.schemas import (
    DIM_PAGES_TABLE,
    DIM_USERS_TABLE,
    INTERACTIONS_TABLE,
    PAGEVIEWS_TABLE,
    RAW_COLUMNS,
)
from trailmark.session import fresh_workspace, workspace
from trailmark.sources.json_lake import raw_rows_from_drops, read_json_files
from trailmark.sources.tables import read_json_drops, read_raw_events, read_raw_rows


def warehouse(spark: SparkSession) -> str:
    """Folder under the shared workspace that holds saved model tables."""
    return workspace(spark, "warehouse")


def stage_events(spark: SparkSession, root: str) -> DataFrame:
    """Build and save stg_clickstream_events from every partition of the lake."""
    return save_staging(read_raw_rows(spark, root), warehouse(spark))


def stage_events_from_json(spark: SparkSession, root: str) -> DataFrame:
    """Build and save staging from the older JSON lake, every file layout."""
    raw = raw_rows_from_drops(read_json_drops(spark, root))
    return save_staging(raw, warehouse(spark))


def stage_json_folder(spark: SparkSession, path: str) -> DataFrame:
    """Build and save staging from JSON lake files under a folder or glob."""
    return save_staging(raw_rows_from_drops(read_json_files(spark, path)), warehouse(spark))


def stage_events_both_lakes(spark: SparkSession, root: str) -> DataFrame:
    """Build and save staging from the Parquet and JSON lakes as one set of rows."""
    raw = read_raw_rows(spark, root).unionByName(raw_rows_from_drops(read_json_drops(spark, root)))
    return save_staging(raw, warehouse(spark))


def scan_date_pruned(spark: SparkSession, root: str, dt_from: str = "2026-06-10", dt_to: str = "2026-06-16") -> DataFrame:
    """Staging over the arrival dates dt_from..dt_to only; other partitions are not read."""
    raw = read_raw_events(spark, root, dt_from, dt_to)
    return models.stage_events(raw)


def _saved_pageviews(spark: SparkSession, root: str) -> DataFrame:
    staging = stage_events(spark, root)
    return publish_table(models.build_pageviews(staging, assume_unique=True), PAGEVIEWS_TABLE, warehouse(spark))


def build_pageviews(spark: SparkSession, root: str) -> DataFrame:
    """Save staging, then fct_pageviews built from it."""
    return _saved_pageviews(spark, root)


def build_dim_users(spark: SparkSession, root: str) -> DataFrame:
    """Save staging and fct_pageviews, then dim_users."""
    return publish_table(models.build_dim_users(_saved_pageviews(spark, root)), DIM_USERS_TABLE, warehouse(spark))


def build_dim_pages(spark: SparkSession, root: str) -> DataFrame:
    """Save staging and fct_pageviews, then dim_pages."""
    return publish_table(models.build_dim_pages(_saved_pageviews(spark, root)), DIM_PAGES_TABLE, warehouse(spark))


def build_user_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Save staging and fct_pageviews, then fct_user_interactions."""
    pageviews = _saved_pageviews(spark, root)
    return publish_table(models.build_user_interactions(pageviews), INTERACTIONS_TABLE, warehouse(spark))


def refresh_models(spark: SparkSession, root: str) -> DataFrame:
    """Refresh every model from the whole lake, no gate; returns the mart view."""
    return refresh(read_raw_rows(spark, root), warehouse(spark)).mart


def daily_engagement_mart(spark: SparkSession, root: str) -> DataFrame:
    """The daily engagement view over freshly saved interaction and page tables."""
    return rebuild_mart(save_staging(read_raw_rows(spark, root), warehouse(spark)), warehouse(spark))


def refresh_models_gated(spark: SparkSession, root: str) -> DataFrame:
    """Refresh with the gate; returns the five report rows, raises when a test fails."""
    result = refresh(read_raw_rows(spark, root), warehouse(spark), gated=True)
    return spark.createDataFrame(result.report, REPORT_SCHEMA)


def gated_refresh_on_failure(spark: SparkSession, root: str) -> DataFrame:
    """Refresh without the latest arrival date, then with it behind the gate; report the tests and what changed."""
    raw = read_raw_events(spark, root)
    latest = raw.agg(F.max("dt")).first()[0]
    refresh(raw.where(F.col("dt") < F.lit(latest)), warehouse(spark))
    return audit_gated_refresh(raw, warehouse(spark))


def crash_safe_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh without the latest arrival date, then with it, stopping once half-way; report what readers see."""
    raw = read_raw_events(spark, root)
    latest = raw.agg(F.max("dt")).first()[0]
    store = ModelStore(spark, fresh_workspace(spark, "models"))
    report = audit_stopped_refresh(raw.where(F.col("dt") < F.lit(latest)), raw, store)
    return spark.createDataFrame(report, "moment string, model string, row_count bigint, changed_rows bigint")


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """The five data tests on staging; raises QualityGateFailed when any test fails."""
    report = quality_report(stage_events(spark, root))
    return spark.createDataFrame(enforce(report), REPORT_SCHEMA)


def quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The five data tests on staging, reported without halting anything."""
    return quality_report(stage_events(spark, root))


def quality_report_by_arrival_date(spark: SparkSession, root: str) -> DataFrame:
    """The five tests on each arrival date's rows staged alone."""
    raw = read_raw_events(spark, root).select(*RAW_COLUMNS, "dt")
    staging = keep_earliest_delivery(raw, keys=("dt", "event_id"))
    cleaned = publish_table(models.clean_events(staging, carry=("dt",)), "stg_events_by_arrival_date", warehouse(spark))
    return quality_report(cleaned, by=("dt",))


def join_fact_users(spark: SparkSession, root: str) -> DataFrame:
    """Every interaction with its user's lifetime profile (inner join on user_key)."""
    users = build_dim_users(spark, root)
    interactions = publish_table(
        models.build_user_interactions(spark.table(PAGEVIEWS_TABLE)), INTERACTIONS_TABLE, warehouse(spark)
    )
    return interactions.join(users, "user_key", "inner").select(
        "interaction_key",
        "user_key",
        "user_id",
        "first_seen_at",
        "last_seen_at",
        "total_lifetime_interactions",
        "event_timestamp",
        "interaction_date",
        "is_high_engagement",
    )


def dedup_keep_latest(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned raw rows (not deduplicated) reduced to the latest instant per id."""
    return keep_latest_instant(models.clean_events(read_raw_rows(spark, root)))

