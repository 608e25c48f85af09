"""Jobs whose result no single SQL statement gives, checked by other means.

Incremental and replayed jobs must equal full rebuilds computed by the SQL of
the models; rewrites must give back every row; audits are recomputed by brute
force; approximate reports must stay within their stated error.
"""

from __future__ import annotations

import json
import os
from collections import Counter

import duckdb
import pytest

from tests.compare import assert_same_rows, duckdb_rows, normalize
from trailmark.jobs import lakes, models, reports

RAW_SELECT = 'event_id, user_id, "timestamp", event_type, page_path, device, duration_seconds'


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, sf0001, odd_dir):
    return sf0001 if request.param == "sf0.001" else odd_dir


def arrival_dates(root: str) -> list[str]:
    _, rows = duckdb_rows(root, "SELECT DISTINCT dt FROM raw_events ORDER BY dt")
    return [r[0] for r in rows]


def test_compaction_keeps_every_row(spark, root):
    assert_same_rows(lakes.compact_lake_partitions(spark, root), root, f"SELECT {RAW_SELECT}, dt FROM raw_events")


def test_landing_then_reading_keeps_every_row(spark, root):
    per_date = dict(Counter(r[0] for r in duckdb_rows(root, "SELECT dt FROM raw_events")[1]))
    got = {r[0]: r[1] for r in lakes.land_event_batches(spark, root).collect()}
    assert got == per_date


def _records(body: str) -> list[dict]:
    text = body.lstrip()
    if text.startswith("["):
        return json.loads(text)
    return [json.loads(line) for line in body.splitlines() if line.strip()]


def test_json_census_and_drift_by_brute_force(spark, root):
    _, drops = duckdb_rows(root, "SELECT object_key, body FROM json_drops")
    layouts: Counter = Counter()
    records_per_layout: Counter = Counter()
    bytes_per_layout: Counter = Counter()
    with_key: Counter = Counter()
    files_with_key: dict[str, set] = {}
    total = 0
    for key, body in drops:
        if body.lstrip().startswith("["):
            layout = "array_one_line" if "\n" not in body.rstrip("\r\n") and "\r" not in body.rstrip("\r\n") else "array_multi_line"
        else:
            layout = "lines"
        recs = _records(body)
        layouts[layout] += 1
        records_per_layout[layout] += len(recs)
        bytes_per_layout[layout] += len(body.encode("utf-8"))
        total += len(recs)
        for rec in recs:
            for k in rec:
                with_key[k] += 1
                files_with_key.setdefault(k, set()).add(key)
    census = {r.layout: (r.files, r.records, r.bytes) for r in lakes.json_layout_census(spark, root).collect()}
    assert census == {k: (layouts[k], records_per_layout[k], bytes_per_layout[k]) for k in layouts}
    expected_keys = ("event_id", "user_id", "timestamp", "event_type", "page_path", "device", "duration_seconds")
    drift = {r.key_name: tuple(r)[1:] for r in lakes.json_schema_drift(spark, root).collect()}
    assert drift == {
        k: (k in expected_keys, with_key[k], total - with_key[k], len(files_with_key.get(k, ())))
        for k in set(with_key) | set(expected_keys)
    }


def json_rows(root: str) -> list[tuple]:
    """Every record of the JSON lake as a raw row, followed by its file's write date and key."""
    _, drops = duckdb_rows(root, "SELECT strftime(timezone('UTC', written_at::TIMESTAMPTZ), '%Y-%m-%d'), object_key, body FROM json_drops")

    def text(v):
        if v is None:
            return None
        return v if isinstance(v, str) else json.dumps(v)

    rows = []
    for written_on, key, body in drops:
        for rec in _records(body):
            d = rec.get("duration_seconds")
            rows.append(
                (
                    *(text(rec.get(c)) for c in ("event_id", "user_id", "timestamp", "event_type", "page_path", "device")),
                    None if d is None else float(d),
                    written_on,
                    key,
                )
            )
    return rows


def test_migrated_json_lake_holds_every_record(spark, root):
    got = [tuple(r) for r in lakes.migrate_json_lake(spark, root).collect()]
    assert normalize(got) == normalize(json_rows(root))


def test_resent_batches_by_brute_force(spark, root):
    _, rows = duckdb_rows(root, f"SELECT object_key, dt, received_at, {RAW_SELECT} FROM raw_events")
    content: dict[str, Counter] = {}
    meta = {}
    for r in rows:
        content.setdefault(r[0], Counter())[tuple(normalize([r[3:]]))[0]] += 1
        meta[r[0]] = (r[1], r[2])
    first_with: dict = {}
    want = []
    for key in sorted(content, key=lambda k: (meta[k][1], k)):
        fingerprint = frozenset(content[key].items())
        if fingerprint in first_with:
            want.append((key, meta[key][0], meta[key][1], sum(content[key].values()), first_with[fingerprint]))
        else:
            first_with[fingerprint] = key
    got = [tuple(r) for r in reports.resent_batches(spark, root).collect()]
    assert normalize(got) == normalize(want)


def _within(approx: int, exact: int) -> bool:
    return abs(approx - exact) <= max(0.08 * exact, 5)
