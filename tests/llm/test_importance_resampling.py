"""Importance resampling against a plain computation text by text."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from trailmark.llm.importance_resampling import crc32_of_each, resample
from trailmark.llm.jobs import documents_like_benchmark

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def features(text: str | None) -> list[str]:
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


def plain_draw(docs: list[tuple[int, str | None]], target: list[str | None]) -> list[tuple]:
    def count(texts):
        return Counter(zlib.crc32(f.encode()) % 10_000 for text in texts for f in features(text))

    corpus, wanted = count(text for _, text in docs), count(target)
    n, m = sum(corpus.values()), sum(wanted.values())
    rows = []
    for doc_id, text in docs:
        found = [zlib.crc32(f.encode()) % 10_000 for f in features(text)]
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (n + 10_000) / ((corpus[b] + 1) * (m + 10_000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(found), weight, score, len(found) >= 39))
    ranked = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: k for k, r in enumerate(ranked[: len(ranked) * 25 // 100], 1)}
    return sorted((*r[:4], ranks.get(r[0])) for r in rows)


def test_matches_plain_draw(spark):
    texts = [" ".join(f"W{(i * j) % 97}é-{j % 11}" for j in range(i)) for i in range(120)]
    texts += [None, "", "...", "one", "ÄB c\x7fd\x00e", "x" * 100_000, "ab " * 30_000, "日本語" * 500 + " tail"]
    docs = list(enumerate(texts))
    table = spark.createDataFrame([(i, text, "clash", 1) for i, text in docs], "doc_id long, text string, bucket string, n int").repartition(5)
    target = ["w3 é 5 w4", None, "W10é-3 w20é-7 tail"]
    found = resample(table, spark.createDataFrame([(t,) for t in target], "text string")).select(*COLUMNS).collect()
    assert sorted(map(tuple, found)) == plain_draw(docs, target)


def test_odd_rows(spark):
    text = " ".join(["word"] * 30)
    docs = spark.createDataFrame([(1, text)] * 8 + [(None, text)], "doc_id long, text string")
    no_target = spark.createDataFrame([], "text string")
    rows = resample(docs, no_target).collect()
    assert sorted(r.rank for r in rows if r.rank) == [1, 2] and len(rows) == 9
    assert [(r.score, r.rank) for r in rows if r.doc_id is None] == [(None, None)]
    assert resample(docs.limit(0), no_target).collect() == []


def test_crcs_of_all_lengths():
    values = [bytes([i % 256]) * (i % 90) for i in range(500)]
    assert crc32_of_each(pa.array(values, pa.large_binary())).tolist() == [zlib.crc32(v) for v in values]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_plain_draw(spark, data_dir, odd_dir, folder):
    root = odd_dir if folder == "odd" else f"{data_dir}/{folder}"
    docs = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{root}/benchmark.parquet").select("text").collect()]
    found = documents_like_benchmark(spark, root)
    assert found.dtypes == [(c, "bigint") for c in COLUMNS]
    assert sorted(map(tuple, found.collect())) == plain_draw(docs, target)
