"""The filter audit against applying every order of the filters to each document in turn."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest

from trailmark.llm.filter_audit import audit_filters, lattice_edges
from trailmark.llm.jobs import filter_interactions

WORD = re.compile(r"[^\x20\x09-\x0D]+")
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
DOCS = "doc_id long, text string, lang string, part string, fails int"
LABELS = "doc_id long, quality int, toxic int"


def plain_audit(docs: list[tuple], labels: list[tuple]) -> dict[tuple, tuple]:
    """Apply all 120 orders document by document; docs are (doc_id, text, lang)."""
    smallest: dict[str, int] = {}
    for doc_id, text, _ in docs:
        smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))
    good = {doc_id for doc_id, quality, _ in labels if quality == 1}
    toxic = {doc_id for doc_id, _, toxic in labels if toxic == 1}
    parts: dict[str, list[tuple[int, set[str]]]] = {}
    for doc_id, text, lang in docs:
        text = text or ""
        words = WORD.findall(text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": smallest[text] < doc_id,
        }
        parts.setdefault(lang or "", []).append((doc_id, {name for name, failed in fails.items() if failed}))
    out, shapley = {}, Counter()
    for part, members in parts.items():
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                removed = [doc_id for doc_id, fails in left if name in fails]
                failing = sum(name in fails for _, fails in members)
                left = [row for row in left if name not in row[1]]
                shapley[part, name] += len(removed)
                only = sum(fails == {name} for _, fails in members)
                lost = [sum(doc_id in marked for doc_id in removed) for marked in (good, toxic)]
                out[part, "".join(order), step] = (len(left), len(removed), failing - len(removed), only, *lost)
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


def collected(df) -> dict[tuple, tuple]:
    rows = df.collect()
    found = {(r.part, r.filter_order, r.step): tuple(r[m] for m in MEASURES) for r in rows}
    assert len(found) == len(rows)
    return found


def test_matches_applying_every_order(spark):
    long = " ".join(f"word{i}" for i in range(250))
    texts = [long, long, long, None, "", "few words", "few words #", long + " $", "same " * 300, "SAME " * 300, long.upper(), "\x0b\n", "é" * 70_000]
    docs = [(i, text, ("en", "de", None, "")[i % 4]) for i, text in enumerate(texts * 3)]
    docs += [docs[0], docs[0], (5, long, "en")]  # repeated rows and a repeated id
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 30, 2)] + [(4, None, None)]
    table = spark.createDataFrame([(*row, "clash", 7) for row in docs], DOCS).repartition(4)
    assert collected(audit_filters(table, spark.createDataFrame(labels, LABELS))) == plain_audit(docs, labels)


def test_missing_id_is_last_and_empty_tables_are_empty(spark):
    docs = spark.createDataFrame([(None, "a", "en", "", 0), (3, "a", "en", "", 0)], DOCS)
    no_labels = spark.createDataFrame([], LABELS)
    found = collected(audit_filters(docs, no_labels, filters={}))
    assert found == {("en", "E", 1): (1, 1, 0, 1, 0, 0, 1)}
    assert audit_filters(docs.limit(0), no_labels).count() == 0


def test_orders_through_the_lattice_add_up():
    edges = lattice_edges(5)
    assert len(edges) == 80
    assert all(sum(edge.orders for edge in edges if edge.bit == 1 << k) == 120 for k in range(5))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_applying_every_order(spark, data_dir, odd_dir, folder):
    root = odd_dir if folder == "odd" else f"{data_dir}/{folder}"
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality", "toxic")
    expected = plain_audit([tuple(r) for r in docs.collect()], [tuple(r) for r in labels.collect()])
    assert collected(filter_interactions(spark, root)) == expected
