"""Inputs that go wrong in practice: broken records, odd batches, resends and late files. All rows are made up."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from trailmark.functions.expressions import utc_date
from trailmark.jobs import lakes, models
from trailmark.plans import audits, reports
from trailmark.plans.refresh import changed_rows
from trailmark.schemas import LAKE, RAW, RAW_COLUMNS
from trailmark.session import fresh_workspace
from trailmark.sources.files import names_in
from trailmark.sources.json_lake import raw_rows_from_drops
from trailmark.sources.lake import EmptyBatch, compact, land, land_batch, read_lake
from trailmark.sources.tables import read_raw_events
from trailmark.streaming import streams

NOON = dt.datetime(2026, 6, 1, 12, tzinfo=dt.timezone.utc)


def drops(spark, *bodies):
    return spark.createDataFrame([(f"f{i}", NOON, body) for i, body in enumerate(bodies)], "object_key string, written_at timestamp, body string")


def event(event_id="1", user="u", path="/a", time="2026-06-01T10:00:00Z", key="k1", received=NOON, device="mobile"):
    return (event_id, user, time, "page_view", path, device, 40.0, "2026-06-01", key, received)


@pytest.mark.parametrize(
    "body",
    [
        '{"event_id":"1"}{"event_id":"2"}',
        '{"event_id":"1"} x',
        '{"event_id":"1"},{"event_id":"2"}',
        '[{"event_id":"1"}][{"event_id":"2"}]',
        '{"event_id":"1"}] {"event_id":"2"}',
        '[{"event_id":"1"}]] [[{"event_id":"2"}]',
        '[{"event_id":"1"}],[{"__end":"x"}]] [[{"event_id":"2"}]',
    ],
)
def test_text_after_a_record_fails(spark, body):
    with pytest.raises(Exception, match="not a single JSON value|MALFORMED|malformed"):
        raw_rows_from_drops(drops(spark, body)).collect()


def test_json_files_are_read_from_a_folder(spark):
    path = fresh_workspace(spark, "json")
    drops(spark, '{"event_id":"1"}\n{"event_id":"2"}', '[{"event_id":3}]').select("body").write.text(path)
    assert {r.event_id for r in models.stage_json_folder(spark, path).collect()} == {"1", "2", "3"}


def test_native_values_land_as_text(spark):
    path = fresh_workspace(spark, "native")
    time = dt.datetime(2026, 6, 1, 10, 0, 0, 5, tzinfo=dt.timezone.utc)
    land(spark.createDataFrame([(7, time, "2026-06-01")], "event_id long, timestamp timestamp, dt string"), path)
    row = read_lake(spark, path).first()
    assert (row.event_id, row.timestamp, row.page_path, row.dt) == ("7", "2026-06-01T10:00:00.000005+00:00", None, "2026-06-01")


def test_batch_without_rows_is_refused(spark):
    with pytest.raises(EmptyBatch):
        land_batch(spark.createDataFrame([], LAKE), fresh_workspace(spark, "none"))


def write_lake(spark, rows):
    root = fresh_workspace(spark, "root")
    spark.createDataFrame(rows, LAKE).write.partitionBy("dt").parquet(f"{root}/raw_events.parquet")
    return root


def test_partitioned_lake_keeps_dt_as_text(spark):
    assert read_raw_events(spark, write_lake(spark, [event()])).first().dt == "2026-06-01"


@pytest.mark.parametrize("device, quarantined", [("mobile", 0), ("tv", 1)])
def test_quarantine_when_one_side_is_empty(spark, device, quarantined):
    root = write_lake(spark, [event(device=device)])
    assert lakes.quarantine_invalid_events(spark, root).count() == quarantined
    assert spark.table(lakes.CLEAN_TABLE).count() == 1 - quarantined
    # Each set is written by its own scan; dealing rows to folders by verdict would sort them first.
    assert not any("verdict=" in file for file in spark.table(lakes.QUARANTINE_TABLE).inputFiles())


def test_resends_with_nulls_in_different_columns(spark):
    later, latest = NOON + dt.timedelta(hours=1), NOON + dt.timedelta(hours=2)
    rows = [
        event(user="x", path=None, key="a"),
        event(user=None, path="x", key="b", received=later),
        event(user=None, path="x", key="c", received=latest),
    ]
    found = audits.resent_batches(spark.createDataFrame(rows, LAKE)).collect()
    assert [(r.object_key, r.original_key) for r in found] == [("c", "b")]


def test_last_day_of_the_calendar(spark):
    row = spark.sql("SELECT timestamp'9999-12-31 23:59:59.999999Z' AS a, timestamp'1969-12-31 23:59:59.999999Z' AS b")
    assert tuple(row.select(utc_date("a"), utc_date("b")).first()) == (dt.date(9999, 12, 31), dt.date(1969, 12, 31))


def test_visitor_estimate_does_not_depend_on_order(spark):
    events = spark.range(20_000).select(
        F.col("id").cast("string").alias("event_id"),
        F.col("id").cast("string").alias("user_id"),
        F.timestamp_seconds(F.lit(1_780_000_000)).alias("event_timestamp"),
        F.lit("page_view").alias("event_type"),
        F.lit("/a").alias("page_path"),
        F.lit("mobile").alias("device_type"),
        F.lit(1.0).alias("duration_seconds"),
    )
    orders = [events.repartition(3), events.repartition(7, "user_id"), events.orderBy(F.desc("event_id"))]
    found = {reports.approx_daily_unique_visitors(models.models.build_pageviews(x)).first().approx_unique_visitors for x in orders}
    assert len(found) == 1 and abs(found.pop() - 20_000) < 1_200


def test_compacted_files_reach_their_size(spark):
    path, table = fresh_workspace(spark, "small"), f"lake_{uuid.uuid4().hex[:8]}"
    rows = spark.range(30_000).select(*(F.sha2(F.concat(F.lit(c), "id"), 256).cast(t).alias(c) if t == "string" else F.lit(1.0).alias(c) for c, t in [(f.name, f.dataType.simpleString()) for f in RAW.fields]), F.lit("2026-06-01").alias("dt"))
    rows.repartition(40).write.partitionBy("dt").parquet(path)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        compacted = compact(spark, path, fresh_workspace(spark, "large"), table, target_bytes=1_000_000)
        sizes = [r[0] for r in spark.sql(f"SELECT DISTINCT _metadata.file_size FROM parquet.`{compacted.inputFiles()[0].rsplit('/', 2)[0]}`").collect()]
    finally:
        spark.conf.set(coalesce, before)
    assert compacted.count() == 30_000 and len(sizes) > 1 and min(sizes) >= 1_000_000


def test_compaction_deals_only_short_dates_out_again(spark):
    # The second date has one text throughout, so its many small files shrink to little when merged.
    path, new, table = fresh_workspace(spark, "small"), fresh_workspace(spark, "large"), f"lake_{uuid.uuid4().hex[:8]}"
    rows = spark.range(20_000).select(*(F.when(F.col("id") < 10_000, F.sha2(F.concat(F.lit(f.name), "id"), 256)).otherwise("a" * 64).cast(f.dataType).alias(f.name) if f.dataType.simpleString() == "string" else F.lit(1.0).alias(f.name) for f in RAW.fields), F.when(F.col("id") < 10_000, "2026-06-01").otherwise("2026-06-02").alias("dt"))
    rows.repartition(60).write.partitionBy("dt").parquet(path)
    compacted = compact(spark, path, new, table, target_bytes=20_000)
    assert names_in(spark, new) == ["lake"]  # no second copy of the whole lake
    files = spark.sql(f"SELECT dt, _metadata.file_path AS file, any_value(_metadata.file_size) AS size FROM parquet.`{new}/lake` GROUP BY ALL").collect()
    assert all(f.size >= 20_000 or [g.dt for g in files].count(f.dt) == 1 for f in files)
    assert compacted.exceptAll(rows).isEmpty() and compacted.count() == 20_000


def test_streamed_pageviews_follow_displaced_rows(spark):
    base = fresh_workspace(spark, "late")
    table = f"views_{uuid.uuid4().hex[:8]}"
    fields = streams.BATCH_SCHEMA.fieldNames()

    def deliver(*rows):
        spark.createDataFrame(rows, LAKE).select(*fields).write.mode("append").partitionBy("dt").parquet(f"{base}/inbox")
        batches = streams.read_stream(spark, f"{base}/inbox", streams.BATCH_SCHEMA)
        streams.start_daily_pageviews(batches, f"{base}/kept", table, f"{base}/tables", f"{base}/checkpoint").awaitTermination()
        return {(str(r.event_date), r.pageviews) for r in streams.read_published(spark, table).collect()}

    assert deliver(event(time="2026-06-01T10:00:00Z", key="b")) == {("2026-06-01", 1)}
    assert deliver(event(time="2026-05-31T10:00:00Z", key="c")) == {("2026-05-31", 1)}  # same arrival, earlier text
    assert deliver(event(time="2026-05-30T10:00:00Z", key="a", received=NOON - dt.timedelta(hours=1))) == {("2026-05-30", 1)}


def test_gated_refresh_keeps_later_tables_on_failure(spark):
    good, bad = write_lake(spark, [event()]), write_lake(spark, [event(), event("2", device="tv")])
    assert all(r.passed for r in models.refresh_models_gated(spark, good).collect())
    before = spark.table("fct_pageviews").collect()
    with pytest.raises(Exception, match="accepted_values"):
        models.refresh_models_gated(spark, bad)
    assert spark.table("fct_pageviews").collect() == before and spark.table("mart_daily_engagement").count() == 1


def test_versions_are_compared_row_by_row(spark):
    before = spark.createDataFrame([("a", 1), ("a", 1), ("b", None)], "k string, v int")
    after = spark.createDataFrame([("a", 1), ("b", None), ("c", 2)], "k string, v int")
    assert tuple(changed_rows(before, after).first()) == (2, 3)
    assert tuple(changed_rows(after, after).first()) == (0, 3)
    assert tuple(changed_rows(after.limit(0), after.limit(0)).first()) == (0, 0)


def test_raw_columns_are_the_declared_ones():
    assert tuple(RAW.fieldNames()) == RAW_COLUMNS
