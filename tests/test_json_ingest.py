"""Loading a folder of JSON files, some broken on purpose, against a plain parser file by file."""

from __future__ import annotations

import json
import os
import re

import pytest

from trailmark.jobs.lakes import ingest_json_folder
from trailmark.plans.json_ingest import JSON_EVENTS_TABLE, ingest_folder
from trailmark.schemas import RAW_COLUMNS
from trailmark.session import fresh_workspace, workspace
from trailmark.sources.json_lake import store_files

RECORD = '{"event_id":7,"duration_seconds":"12.50","extra":[1]}'
MADE_UP = {
    "lines": f"{RECORD}\n\n{RECORD}\r\n{{}}\n",
    "array": f" [{RECORD},\n{RECORD}]\n",
    "blank": " \n\t",
    "nothing": "",
    "no_records": "\n[ ]\n",
    "null_duration": '{"duration_seconds":null}',
    "text_after": f"{RECORD} x",
    "closed_early": f"{RECORD}] [{RECORD}",
    "array_closed_early": f"[{RECORD}]] [[{RECORD}]",
    "two_on_a_line": f"{RECORD},{RECORD}",
    "one_bad_line": f"{RECORD}\n{{\"event_id\":\n{RECORD}",
    "number": "12",
    "number_in_array": f"[{RECORD},1]",
    "null_in_array": f"[{RECORD},null]",
    "word_duration": '{"duration_seconds":"long"}',
    "true_duration": '{"duration_seconds":true}',
    "empty_duration": '{"duration_seconds":""}',
    "object_duration": '{"duration_seconds":{"s":1}}',
    "single_quotes": "{'event_id':'1'}",
    "a b+c%20é": RECORD,
}


def plain_verdict(body: str) -> tuple[str, int]:
    try:
        records = json.loads(body) if body.lstrip().startswith("[") else [json.loads(x) for x in re.split(r"\r?\n", body) if x.strip()]
        for record in records:
            duration = record.get("duration_seconds")
            if duration is not None and (isinstance(duration, bool) or not isinstance(duration, int | float | str)):
                raise ValueError(duration)
            float(duration or (0 if duration is None else duration))
    except (ValueError, AttributeError):
        return "broken", 0
    return ("loaded" if records else "empty"), len(records)


def test_every_file_is_reported_and_broken_ones_are_set_aside(spark):
    folder, aside = fresh_workspace(spark, "json"), fresh_workspace(spark, "aside")
    files = {f"year=2026/05/01/{name}.json": body.encode() for name, body in MADE_UP.items()}
    files["year=2026/05/01/not_utf8.json"] = b'{"event_id":"\xff"}'
    others = {"year=2026/05/x.json": b"1", "2026/05/01/x.json": b"1", "year=2026/05/01/x.txt": b"1", "a/year=2026/05/01/x.json": b"1"}
    rows = list((files | others).items())
    assert store_files(spark.createDataFrame(rows, "object_key string, content binary"), folder) == len(rows)

    report = {r.object_key: (r.status, r.records) for r in ingest_folder(spark, folder, aside, workspace(spark, "warehouse")).collect()}
    expected = {f"year=2026/05/01/{name}.json": plain_verdict(body) for name, body in MADE_UP.items()}
    assert report == expected | {"year=2026/05/01/not_utf8.json": ("broken", 0)}
    saved = spark.table(JSON_EVENTS_TABLE)
    assert saved.columns == [*RAW_COLUMNS, "object_key"]
    assert saved.count() == sum(n for _, n in report.values())
    assert saved.where("event_id = '7' AND duration_seconds = 12.5").count() == 5

    base, kept = aside.removeprefix("file:"), {}
    for path, _, names in os.walk(base):
        for name in (n for n in names if n.endswith(".json")):
            with open(os.path.join(path, name), "rb") as file:
                kept[os.path.relpath(os.path.join(path, name), base)] = file.read()
    assert kept == {key: files[key] for key, (status, _) in report.items() if status == "broken"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_lake_matches_plain_parser(spark, data_dir, odd_dir, folder):
    root = odd_dir if folder == "odd" else f"{data_dir}/{folder}"
    drops = spark.read.parquet(f"{root}/json_drops.parquet")
    path = fresh_workspace(spark, "json")
    store_files(drops.selectExpr("object_key", "encode(body, 'UTF-8') AS content"), path)
    report = {r.object_key: (r.status, r.records) for r in ingest_json_folder(spark, path).collect()}
    assert report == {r.object_key: plain_verdict(r.body) for r in drops.collect()}
