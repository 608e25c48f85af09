"""Audits of repeated rows look closely only at rows that share their values; all rows are made up here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trailmark.operators.dedup import rows_sharing
from trailmark.plans import audits
from trailmark.schemas import RAW


@pytest.fixture
def deliveries(spark):
    def row(event_id, user="u", second=0):
        return (event_id, user, f"2026-06-05T10:00:{second:02d}Z", "page_view", "/a", "mobile", 1.0)

    rows = [row("1"), row("1"), row("2"), row("2", "v", 5), row("3"), row(None), row(None)]
    return spark.createDataFrame(rows, RAW).withColumns({"dt": F.lit("2026-06-05"), "object_key": F.lit("a")})


def test_rows_sharing_values(deliveries):
    assert sorted(r.event_id or "" for r in rows_sharing(deliveries, "event_id").collect()) == ["", "", "1", "1", "2", "2"]


@pytest.mark.parametrize(
    "audit, expected",
    [
        (audits.check_unique_raw, {("1", 2, 1), ("2", 2, 1)}),
        (audits.conflicting_event_versions, {("2", 2, 2, 2, True)}),
        (audits.retry_copies_by_batch, {("2026-06-05", "a", 7, 5, 2)}),
    ],
)
def test_audits_of_repeated_rows(deliveries, audit, expected):
    found = audit(deliveries)
    assert {tuple(r) for r in found.collect()} == expected
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
