"""Operators on small rows built here, including odd ones: NULL ids, NaN, ties and case noise."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from trailmark.functions import expressions as E
from trailmark.operators.dedup import keep_earliest_delivery, keep_latest_instant
from trailmark.plans import models, reports
from trailmark.schemas import RAW, STAGING
from trailmark.sources.lake import EmptyBatch, land_batch, read_lake

NAN = float("nan")


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW)


def test_keep_earliest_delivery_uses_text_order_and_ties(spark):
    rows = [
        ("a", "u2", "2026-06-01T10:00:00+00:00", "page_view", "/b", "mobile", 5.0),
        ("a", "u1", "2026-06-01T10:00:00+00:00", "page_view", "/b", "mobile", 5.0),
        ("a", "u0", "2026-06-01T11:00:00+00:00", "page_view", "/a", "mobile", 1.0),
        ("b", "u9", None, "click", "/x", "tablet", 1.0),
        ("b", "u9", "2026-06-02T00:00:00Z", "click", "/x", "tablet", 1.0),
        (None, "n1", "2026-06-03T00:00:00Z", "click", "/y", None, None),
        (None, "n0", "2026-06-03T00:00:00Z", "click", "/y", None, None),
    ]
    kept = {r.event_id: r for r in keep_earliest_delivery(raw(spark, rows)).collect()}
    assert set(kept) == {"a", "b", None}
    assert kept["a"].user_id == "u1"
    assert kept["b"].timestamp == "2026-06-02T00:00:00Z"
    assert kept[None].user_id == "n0"


def test_nan_duration_sorts_above_numbers_and_null_last(spark):
    rows = [
        ("c", "u", "t", "e", "/p", "d", NAN),
        ("c", "u", "t", "e", "/p", "d", None),
        ("c", "u", "t", "e", "/p", "d", 7.0),
    ]
    [row] = keep_earliest_delivery(raw(spark, rows)).collect()
    assert row.duration_seconds == 7.0
    [row] = keep_earliest_delivery(raw(spark, rows[:2])).collect()
    assert math.isnan(row.duration_seconds)


def test_keep_latest_instant_drops_null_ids(spark):
    rows = [
        ("a", "u", dt.datetime(2026, 6, 1, 10), "view", "/a", "mobile", 1.0),
        ("a", "u", dt.datetime(2026, 6, 1, 12), "view", "/b", "mobile", 1.0),
        ("a", "u", None, "view", "/c", "mobile", 1.0),
        (None, "u", dt.datetime(2026, 6, 1, 9), "view", "/d", "mobile", 1.0),
    ]
    out = keep_latest_instant(spark.createDataFrame(rows, STAGING)).collect()
    assert [(r.event_id, r.page_path) for r in out] == [("a", "/b")]


def test_stage_events_cleans_and_collapses_null_ids(spark):
    rows = [
        ("1", None, "2026-06-01T23:30:00-02:00", "page_view", "/Product/101", "desktop", 31.0),
        ("1", "u1", "2026-06-01T23:30:00-02:00", "page_view", "/product/101", "desktop", 31.0),
        (None, "u2", "2026-06-01 10:00:00", "click", "/HOME", "Mobile", None),
        (None, "u3", "2026-06-01 10:00:01", "click", "/home", "tv", None),
    ]
    staged = {r.event_id: r for r in models.stage_events(raw(spark, rows)).collect()}
    assert len(staged) == 2
    # The rows of id 1 differ only in the user: NULL sorts last, so u1 wins.
    assert staged["1"].user_id == "u1"
    assert staged["1"].event_timestamp == dt.datetime(2026, 6, 2, 1, 30)
    assert staged[None].page_path == "/home" and staged[None].user_id == "u2"


def test_stage_events_fills_anonymous(spark):
    rows = [("9", None, "2026-06-01T00:00:00Z", "page_view", "/a", "mobile", 1.0)]
    [row] = models.stage_events(raw(spark, rows)).collect()
    assert row.user_id == "ANONYMOUS"


def test_unparseable_instant_fails_staging(spark):
    rows = [("1", "u", "yesterday", "page_view", "/a", "mobile", 1.0)]
    with pytest.raises(Exception, match="unparseable event timestamp"):
        models.stage_events(raw(spark, rows)).collect()


def test_expressions(spark):
    df = spark.createDataFrame(
        [("/product/101", 30.0, 23, 4000), ("/", 30.5, 1, 0), (None, NAN, 1, 3), ("home", None, 2, 3)],
        "path string, d double, part int, whole int",
    )
    out = df.select(
        E.path_category("path").alias("cat"),
        E.high_engagement("d").alias("hi"),
        E.percent("part", "whole").alias("pct"),
    ).collect()
    assert [r.cat for r in out] == ["product", "", None, ""]
    assert [r.hi for r in out] == [False, True, True, False]
    assert [r.pct for r in out] == [0.57, None, 33.33, 66.67]


def test_instant_helpers(spark):
    df = spark.createDataFrame(
        [("2026-06-07T23:59:59.999999-00:30",), ("2026-06-08 00:00:00",), ("2024",), (None,)], "t string"
    )
    out = df.select(
        E.try_parse_instant("t").alias("ts"),
        E.is_unparseable_instant("t").alias("bad"),
    ).withColumns({"d": E.utc_date("ts"), "w": E.week_start(E.utc_date("ts")), "h": E.utc_hour("ts")}).collect()
    assert out[0].d == dt.date(2026, 6, 8) and out[0].h == dt.datetime(2026, 6, 8, 0)
    assert out[1].w == dt.date(2026, 6, 8)  # a Monday
    assert [r.bad for r in out] == [False, False, True, False]
    assert out[2].ts is None and out[3].ts is None


def test_land_batch_refuses_empty_and_prunes_on_read(spark, tmp_path):
    lake = str(tmp_path / "lake")
    with pytest.raises(EmptyBatch):
        land_batch(raw(spark, []), lake)
    batch = raw(spark, [("1", "u", "t", "e", "/p", "d", None), ("1", "u", "t", "e", "/p", "d", None)])
    land_batch(batch, lake, F.lit("2026-06-01"))
    land_batch(batch.limit(1), lake, F.lit("2026-06-02"))
    assert read_lake(spark, lake).count() == 3
    assert read_lake(spark, lake, "2026-06-02", "2026-06-02").count() == 1
    plan = read_lake(spark, lake, "2026-06-02", "2026-06-02")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2026-06-02" in plan


def test_rolling_visitors_over_a_gap_and_sections(spark):
    visits = [("u1", "/home", 1), ("u1", "/home", 1), ("u1", "/blog", 3), ("u2", "/home", 3), ("u1", "/home", 40), (None, "/home", 40)]
    start = dt.datetime(2025, 12, 31, 10)
    rows = [
        (f"e{k}", user, f"{(start + dt.timedelta(days=day)).isoformat()}Z", "page_view", path, "mobile", 1.0)
        for k, (user, path, day) in enumerate(visits)
    ]
    found = reports.rolling_active_visitors(models.pageviews_from_raw(raw(spark, rows))).collect()
    counts = {((r.as_of_date - dt.date(2025, 12, 31)).days, r.primary_category): tuple(r)[2:] for r in found}
    assert len(counts) == len(found)
    assert {day for day, section in counts if section is None} == {*range(1, 33), 40}
    assert counts[3, None] == (2, 2, 2) and counts[3, "HOME"] == (1, 2, 2) and counts[3, "BLOG"] == (1, 1, 1)
    assert counts[8, "HOME"] == (0, 1, 2) and counts[31, "HOME"] == (0, 0, 1) and counts[31, None] == (0, 0, 2)
    assert counts[40, None] == counts[40, "HOME"] == (2, 2, 2) and (40, "BLOG") not in counts


def test_a_busy_section_is_joined_in_many_tasks(spark):
    rows = [(f"e{k}", f"u{k % 50}", dt.datetime(2026, 6, 1, 0, k // 60, k % 60), "page_view", "/home", "mobile", 40.0) for k in range(600)]
    pageviews = models.build_pageviews(spark.createDataFrame(rows, STAGING), assume_unique=True)
    tables = {"interactions": models.build_user_interactions(pageviews), "pages": models.build_dim_pages(pageviews)}
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = spark.sql("SELECT SPARK_PARTITION_ID() AS task, COUNT(*) AS n " + models.SECTION_JOIN_SQL + " GROUP BY task", **tables)
        per_task = [r.n for r in joined.collect()]
        mart = models.daily_engagement(**tables).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(per_task) == 600 and max(per_task) < 400
    assert [(r.total_pageviews, r.unique_visitors, r.high_engagement_pct) for r in mart] == [(600, 50, 100.0)]
