"""Full refresh of every model, with or without the quality gate.

Order: staging, (gate), pageviews, then users, pages and interactions, each
saved as a table built from the saved table before it, and last the mart view.
refresh_store does the same in a model store, where all of them change at once.
A rerun on the same input gives the same tables; a rerun after a crash
rebuilds each table from its predecessor and ends in the same state.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from trailmark.operators.quality import QualityGateFailed, enforce, quality_report
from trailmark.plans.catalog import create_mart_view, publish_table
from trailmark.plans.model_store import ModelStore, Version
from trailmark.plans.models import (
    build_dim_pages,
    build_dim_users,
    build_pageviews,
    build_user_interactions,
    daily_engagement,
    stage_events,
)
from trailmark.schemas import (
    DIM_PAGES_TABLE,
    DIM_USERS_TABLE,
    INTERACTIONS_TABLE,
    MART_VIEW,
    PAGEVIEWS_TABLE,
    STAGING_TABLE,
)

MODELS = (STAGING_TABLE, PAGEVIEWS_TABLE, DIM_USERS_TABLE, DIM_PAGES_TABLE, INTERACTIONS_TABLE, MART_VIEW)
LATER_TABLES = (PAGEVIEWS_TABLE, DIM_USERS_TABLE, DIM_PAGES_TABLE, INTERACTIONS_TABLE, MART_VIEW)


@dataclass
class RefreshResult:
    mart: DataFrame | None
    report: list[Row] | None


def save_staging(raw: DataFrame, warehouse: str) -> DataFrame:
    """Build stg_clickstream_events from raw rows and save it."""
    return publish_table(stage_events(raw), STAGING_TABLE, warehouse)


def rebuild_mart(staging: DataFrame, warehouse: str) -> DataFrame:
    """Save only the tables behind the mart view and (re)create it; returns the view."""
    pageviews = publish_table(build_pageviews(staging, assume_unique=True), PAGEVIEWS_TABLE, warehouse)
    publish_table(build_dim_pages(pageviews), DIM_PAGES_TABLE, warehouse)
    publish_table(build_user_interactions(pageviews), INTERACTIONS_TABLE, warehouse)
    return create_mart_view(staging.sparkSession)


def rebuild_from_staging(staging: DataFrame, warehouse: str) -> DataFrame:
    """Save the tables after staging and (re)create the mart view; returns the view."""
    mart = rebuild_mart(staging, warehouse)
    publish_table(build_dim_users(staging.sparkSession.table(PAGEVIEWS_TABLE)), DIM_USERS_TABLE, warehouse)
    return mart


def refresh(raw: DataFrame, warehouse: str, gated: bool = False) -> RefreshResult:
    """Refresh every model from raw rows.

    With gated=True the five data tests run on the saved staging table first;
    when one fails, QualityGateFailed is raised and the later tables and the
    view are left exactly as they were.
    """
    staging = save_staging(raw, warehouse)
    report = enforce(quality_report(staging)) if gated else None
    return RefreshResult(mart=rebuild_from_staging(staging, warehouse), report=report)


def refresh_store(raw: DataFrame, store: ModelStore, on_saved: Callable[[str], None] = lambda name: None) -> Version:
    """Refresh every model from raw rows and show all of them to readers at once.

    Each model is built from the saved one before it; the daily mart is saved
    like the others. `on_saved` is told each name, for progress reports. If
    anything fails, readers keep the version they have, and running the
    refresh again completes it and removes what the failed run had written.
    """
    change = store.change()

    def save(name: str, rows: DataFrame) -> DataFrame:
        saved = change.replace(name, rows)
        on_saved(name)
        return saved

    staging = save(STAGING_TABLE, stage_events(raw))
    pageviews = save(PAGEVIEWS_TABLE, build_pageviews(staging, assume_unique=True))
    save(DIM_USERS_TABLE, build_dim_users(pageviews))
    pages = save(DIM_PAGES_TABLE, build_dim_pages(pageviews))
    interactions = save(INTERACTIONS_TABLE, build_user_interactions(pageviews))
    save(MART_VIEW, daily_engagement(interactions, pages, ordered=False))
    return change.publish()


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: `failures`, the rows found in only one of two versions of a table, and `row_count` of the later one."""
    sides = before.withColumn("side", F.lit(-1)).unionByName(after.withColumn("side", F.lit(1)))
    per_row = sides.groupBy(*before.columns).agg(F.sum("side").alias("surplus"), F.count_if(F.col("side") == 1).alias("n"))
    return per_row.agg(
        F.coalesce(F.sum(F.abs("surplus")), F.lit(0)).alias("failures"), F.coalesce(F.sum("n"), F.lit(0)).alias("row_count")
    )


def audit_gated_refresh(raw: DataFrame, warehouse: str) -> DataFrame:
    """Run a gated refresh over saved models and report its tests and what it changed.

    Five rows are the data tests, with the size of the new staging table. Five
    named 'unchanged' compare each later table with its version before the run.
    A failed test ends the refresh, not this report.
    """
    spark = raw.sparkSession
    before = {name: spark.table(name) for name in LATER_TABLES}  # these keep reading the version current now
    try:
        report = refresh(raw, warehouse, gated=True).report
    except QualityGateFailed as failure:
        report = failure.report
    staged = spark.table(STAGING_TABLE).count()
    tests = [(r.check_name, r.column_name, r.failures, r.passed, staged) for r in report]
    audit = spark.createDataFrame(tests, "check_name string, subject string, failures bigint, passed boolean, row_count bigint")
    for name, version in before.items():
        compared = changed_rows(version, spark.table(name))
        audit = audit.unionByName(
            compared.select(
                F.lit("unchanged").alias("check_name"),
                F.lit(name).alias("subject"),
                "failures",
                (F.col("failures") == 0).alias("passed"),
                "row_count",
            )
        )
    return audit


def audit_stopped_refresh(earlier: DataFrame, raw: DataFrame, store: ModelStore) -> list[tuple[str, str, int, int]]:
    """Stop a refresh half-way, run it again, and report what readers of the models see each time.

    The models are first built from `earlier`, then from `raw`. Rows are
    (moment, model, row_count, changed_rows since the moment before) at the
    moments before, stopped and after.
    """

    def stop(name: str) -> None:
        if name == DIM_USERS_TABLE:
            raise InterruptedError("refresh stopped on purpose")

    def seen(moment: str, previous: Version) -> list[tuple[str, str, int, int]]:
        now, rows = store.current(), []
        for name in MODELS:
            after = store.read(name, now)
            before = store.read(name, previous) if previous.tables else after.limit(0)
            compared = changed_rows(before, after).first()
            rows.append((moment, name, compared.row_count, compared.failures))
        return rows

    refresh_store(earlier, store)
    report = seen("before", Version(0, {}))
    with store.reading() as first:
        try:
            refresh_store(raw, store, on_saved=stop)
        except InterruptedError:
            report += seen("stopped", first)
        refresh_store(raw, store)
        report += seen("after", first)
    store.clean()
    return report
