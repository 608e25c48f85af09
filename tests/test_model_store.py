"""The store of models: one-step versions, parts that keep their files, and removal of what nobody reads."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from trailmark.plans.models import stage_events
from trailmark.session import fresh_workspace
from trailmark.sources.files import create_once, names_in, read_text


def numbers(spark, *values):
    return spark.createDataFrame([(v, f"p{v % 3}") for v in values], "n long, part string")


def test_a_file_is_created_once_and_whole(spark):
    file = f"{fresh_workspace(spark, 'files')}/a"
    assert create_once(spark, file, "first é") and not create_once(spark, file, "second")
    assert read_text(spark, file) == "first é"
    assert names_in(spark, file.rpartition("/")[0]) == ["a"] and names_in(spark, f"{file}-missing") == []


def raw_row(event_id, day, user="u", path="/a", duration=40.0):
    return (event_id, user, f"2026-06-{day:02d}T10:00:00Z" if day else None, "page_view", path, "mobile", duration)
