"""Near-duplicate vectors against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from trailmark.llm.embedding_dedup import similar_vectors
from trailmark.llm.jobs import similar_embeddings

SCHEMA = "vec_id long, embedding array<float>, node string, copies int"


def all_pairs(rows: list[tuple[int, list | None]], cosine: float) -> dict[int, tuple[int, int]]:
    """vec_id: (links, smallest id reachable), comparing every pair."""
    usable = {i for i, x in rows if x is not None and all(v is not None and np.isfinite(v) for v in x) and any(x)}
    size = max((len(x) for i, x in rows if i in usable), default=0)
    units = np.array([x if i in usable and len(x) == size else [0] * size for i, x in rows], float)
    units /= np.maximum(np.linalg.norm(units, axis=1, keepdims=True), 1e-300)
    linked = units @ units.T >= cosine - 1e-12
    np.fill_diagonal(linked, False)
    label = np.array([i for i, _ in rows])
    while True:
        new = np.minimum(label, np.where(linked, label, label.max()).min(axis=1))
        if (new == label).all():
            return {i: (int(n), int(c)) for (i, _), n, c in zip(rows, linked.sum(axis=1), label, strict=True)}
        label = new


def made_up_vectors() -> list[tuple[int, list | None]]:
    """Unrelated vectors, a large group of near copies, a chain of links, equal vectors, and odd ones."""
    random = np.random.default_rng(3)
    lone = random.standard_normal((150, 12))
    group = lone[0] + 0.05 * random.standard_normal((120, 12))
    angle = np.arange(12) * 0.3
    chain = np.outer(np.cos(angle), np.eye(12)[0]) + np.outer(np.sin(angle), np.eye(12)[1])
    vectors = [*lone, *group, *chain, *[lone[1]] * 40, 3 * lone[2]]
    rows = [v.astype(np.float32).tolist() for v in vectors]
    rows += [None, [], [0.0] * 12, [1.0] * 5, [float("nan")] * 12, [None, *[1.0] * 11], [float("inf"), *[1.0] * 11]]
    return [(int(i), row) for i, row in zip(random.permutation(len(rows)), rows, strict=True)]


def test_finds_the_links_of_all_pairs(spark):
    rows = made_up_vectors()
    table = spark.createDataFrame([(*row, "clash", 5) for row in rows], SCHEMA).repartition(6)
    found = similar_vectors(table, cell=30, region=90, degree=6, block=25, sample=2000, min_recall=1.0).collect()
    expected = all_pairs(rows, 0.95)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected and len(found) == len(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_repeated_rows_rows_without_id_and_no_rows(spark):
    rows = [(4, [1.0, 0.0]), (4, [1.0, 0.0]), (9, [2.0, 0.1]), (None, [1.0, 0.0]), (None, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in similar_vectors(table).collect() if r.vec_id)
    assert found == [(4, 2, 4, True), (4, 2, 4, True), (9, 2, 4, False)]
    assert [(r.n_links, r.component_id, r.kept) for r in similar_vectors(table).where("vec_id IS NULL").collect()] == [(0, None, True)] * 2
    assert similar_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_all_pairs(spark, data_dir, odd_dir, folder):
    root = odd_dir if folder == "odd" else f"{data_dir}/{folder}"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    found = similar_embeddings(spark, root)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == all_pairs(rows, 0.95)
