"""Erasing a visitor: what is reported, what stays, and that nothing is left to erase."""

import datetime as dt
import json
from collections import Counter

from trailmark.jobs.lakes import erase_visitor
from trailmark.sources.tables import read_json_drops, read_raw_events

VISITOR = "USR_4242"
NOW = dt.datetime(2026, 6, 1, 12)


def is_visitor(user_id):
    return user_id is not None and str(user_id).strip(" ").lower() == VISITOR.lower()


def records_of(body):
    """The records of a JSON lake file, numbers as their text."""
    read = {"parse_float": str, "parse_int": str}
    if body.lstrip().startswith("["):
        return json.loads(body, **read)
    return [json.loads(line, **read) for line in body.splitlines() if line.strip()]


def check(spark, root, new_root):
    """Run the job over the tables in `root` and compare it with a plain recount."""
    reported = {(r.lake, r.object_key): (r.rows_before, r.rows_erased) for r in erase_visitor(spark, root, VISITOR, new_root).collect()}
    events, drops = read_raw_events(spark, root).collect(), read_json_drops(spark, root).collect()
    rows = Counter(("parquet", r.object_key) for r in events) + Counter(("json", d.object_key) for d in drops for _ in records_of(d.body))
    erased = Counter(("parquet", r.object_key) for r in events if is_visitor(r.user_id))
    erased += Counter(("json", d.object_key) for d in drops for r in records_of(d.body) if is_visitor(r.get("user_id")))
    assert reported == {key: (rows[key], n) for key, n in erased.items()}

    assert Counter(map(repr, read_raw_events(spark, new_root).collect())) == Counter(repr(r) for r in events if not is_visitor(r.user_id))
    after = {d.object_key: d for d in read_json_drops(spark, new_root).collect()}
    for drop in drops:
        others = [r for r in records_of(drop.body) if not is_visitor(r.get("user_id"))]
        if ("json", drop.object_key) not in erased:
            assert after.pop(drop.object_key) == drop
        elif others:
            new = after.pop(drop.object_key)
            assert records_of(new.body) == others and new.written_at == drop.written_at
    assert not after
    users = {r.user_id for r in spark.table("dim_users").select("user_id").collect()}
    assert users and not any(map(is_visitor, users))
    return reported


def test_whole_tables(spark, sf0001, tmp_path):
    assert {lake for lake, _ in check(spark, sf0001, f"{tmp_path}/once")} == {"parquet", "json"}
    assert check(spark, f"{tmp_path}/once", f"{tmp_path}/twice") == {}


def test_odd_rows(spark, tmp_path):
    # Made-up deliveries: spellings of one id, repeated records, extra keys, long numbers and files that end up empty.
    def event(key, user):
        return ("e1", user, "2026-06-01T10:00:00Z", "page_view", "/home", "mobile", 1.5, "2026-06-01", key, NOW)

    columns = "event_id string, user_id string, timestamp string, event_type string, page_path string, device string, duration_seconds double, dt string, object_key string, received_at timestamp"
    users = ["USR_4242", " usr_4242 ", None, "USR_42421", "USR_1", "USR_1"]
    rows = [event("a", user) for user in users] + [event("b", "Usr_4242")]
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/raw_events.parquet")
    other = '{"user_id": "USR_1", "extra": {"price": 1.10, "n": 123456789012345678901234567890}, "note": "a, \\"b\\" ] é"}'
    own = '{"user_id": "usr_4242 ", "event_id": 7}'
    bodies = {
        "lines": f"{other}\n\n{own}\r\n{other}\n",
        "array": f"[{own}, {other}, {other}]\n",
        "pretty": "[\n  " + json.dumps({"user_id": None, "x": [1, 2]}, indent=4) + f",\n  {own}\n]",
        "gone": f"[{own}]",
        "untouched": f"  [ {other} ]",
        "no records": "[]",
    }
    spark.createDataFrame([(key, NOW, body) for key, body in bodies.items()], "object_key string, written_at timestamp, body string").write.parquet(
        f"{tmp_path}/json_drops.parquet"
    )
    found = check(spark, str(tmp_path), f"{tmp_path}/new")
    assert found["parquet", "a"] == (6, 2) and found["parquet", "b"] == (1, 1) and found["json", "gone"] == (1, 1)
    new = {d.object_key: d.body for d in read_json_drops(spark, f"{tmp_path}/new").collect()}
    assert new["lines"] == f"{other}\n{other}\n" and new["array"] == f"[{other}, {other}]"
