"""Connected components against a search on the driver, on small graphs that the tests build."""

import random

import pytest

from trailmark.llm.components import connected


def reachable(links):
    """Each linked node with the smallest node it can reach."""
    near = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    smallest = {}
    for start in sorted(near):
        waiting = [start]
        while waiting:
            node = waiting.pop()
            if node not in smallest:
                smallest[node] = start
                waiting.extend(near[node])
    return smallest


def graph():
    rng = random.Random(3)
    chain = [(k, k + 1) for k in range(-60, 60)]
    star = [(1000, 1001 + k) for k in range(80)]
    loose = [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(90)]
    return chain + star + loose + star[:5] + [(7000, 7000), (1 << 62, -(1 << 62))]


@pytest.mark.parametrize("last_links", [0, 50, 1 << 20])
def test_components_match_a_search(spark, last_links):
    links = graph()
    found = connected(spark.createDataFrame(links, "a long, b long").repartition(4), last_links).collect()
    expected = reachable(links)
    assert len(found) == len(expected) and {row.node for row in found} == set(expected)
    pairs = {(row.component, expected[row.node]) for row in found}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_no_links(spark):
    assert connected(spark.createDataFrame([], "a long, b long")).collect() == []
