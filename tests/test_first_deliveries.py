"""Streamed deduplication over several micro-batches, on rows made up here."""

from __future__ import annotations

import datetime as dt

from trailmark.session import fresh_workspace, workspace
from trailmark.sources.files import names_in
from trailmark.streaming import streams


def test_first_deliveries_without_state(spark):
    base = fresh_workspace(spark, "first_deliveries")

    def deliver(*rows):
        full = [(i, user, "2026-06-05T10:00:00Z", "page_view", "/a", "mobile", 1.0, "a", dt.datetime(2026, 6, day), f"2026-06-{day:02d}") for i, user, day in rows]
        spark.createDataFrame(full, streams.BATCH_SCHEMA).write.mode("append").partitionBy("dt").parquet(f"{base}/inbox")
        streams.start_dedup(streams.read_stream(spark, f"{base}/inbox", streams.BATCH_SCHEMA), f"{base}/out", f"{base}/checkpoint").awaitTermination()

    deliver(("1", "first", 5), ("1", "later", 6), ("2", "late", 6), (None, "x", 5))
    deliver(("1", "again", 7), ("2", "early", 4), ("3", "new", 7), (None, "x", 5))
    found = sorted((r.event_id or "", r.user_id) for r in streams.read_first_deliveries(spark, f"{base}/out").collect())
    assert found == [("", "x"), ("", "x"), ("1", "first"), ("2", "early"), ("3", "new")]
    landed = streams.read_kept(spark, f"{base}/out/kept").where("batch_id = 1").collect()
    assert {r.event_id for r in landed} == {"2", "3"}  # a duplicate is not landed again
    assert "state" not in names_in(spark, f"{base}/checkpoint/kept")


def test_daily_pageviews_follow_a_displaced_delivery(spark):
    base = fresh_workspace(spark, "displaced_pageviews")
    for arrival, event_day in ((6, 5), (4, 3)):  # the second delivery arrived earlier and names another day
        row = ("1", "u", f"2026-06-{event_day:02d}T10:00:00Z", "page_view", "/shop/1", "mobile", 40.0, "a", dt.datetime(2026, 6, arrival), f"2026-06-{arrival:02d}")
        spark.createDataFrame([row], streams.BATCH_SCHEMA).write.mode("append").partitionBy("dt").parquet(f"{base}/inbox")
        batches = streams.read_stream(spark, f"{base}/inbox", streams.BATCH_SCHEMA)
        streams.start_daily_pageviews(batches, f"{base}/kept", "displaced_pageviews", workspace(spark, "warehouse"), f"{base}/checkpoint").awaitTermination()
        assert [tuple(r) for r in streams.read_published(spark, "displaced_pageviews").collect()] == [(dt.date(2026, 6, event_day), "SHOP", 1, 1)]
    assert "state" not in names_in(spark, f"{base}/checkpoint")
    counted = spark.read.parquet(f"{base}/kept_counts").where("batch_id = 1").select("event_date", "pageviews").collect()
    assert {tuple(r) for r in counted} == {(dt.date(2026, 6, 3), 1), (dt.date(2026, 6, 5), -1)}  # the other rows are not counted again
