"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.llm.tables import save_and_reread


#: Most links that are left to a single task.
LAST_LINKS = 1 << 20


def roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the links (a, b), and for each the smallest node that links lead to."""
    names, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    (left, right), root = np.split(places, 2), np.arange(len(names))
    while (root[left] != root[right]).any():
        ends = root[left], root[right]
        np.minimum.at(root, np.maximum(*ends), np.minimum(*ends))
        while (root[root] != root).any():
            root = root[root]
    return names, names[root]


def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(old, new) for each node of the links (a, b) that one task reads."""
    links = [(batch.column("a").to_numpy(), batch.column("b").to_numpy()) for batch in batches]
    if links:
        found = roots(*(np.concatenate(side) for side in zip(*links, strict=True)))
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], names=["old", "new"])


def connected(links: DataFrame, last_links: int = LAST_LINKS) -> DataFrame:
    """(node, component) for every node in `links` (a, b: long); nodes are connected if they share `component`.

    In each round every node joins the neighbour that a hash, new in each
    round, puts first, and links are redrawn between what is left. Long chains
    shrink by about half a round, and a node with many links is one row per
    link that is combined before it is shuffled. Once no more than `last_links`
    links are left, one task settles them, which spares the many short rounds.
    """
    links = save_and_reread(links.where("a != b").select("a", "b").distinct(), "links")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    turn = 0

    def order(node: str) -> Column:
        return F.xxhash64(F.lit(turn), F.col(node))

    def moved(table: DataFrame, column: str, moves: DataFrame) -> DataFrame:
        joined = table.join(moves, table[column] == moves["old"], "left")
        return joined.withColumn(column, F.coalesce("new", column)).drop("old", "new")

    while links.count() > last_links:
        turn += 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(F.struct(order("b").alias("order"), F.col("b").alias("node"))).alias("first"))
        moves = save_and_reread(
            first.where(F.col("first.order") < order("a")).select(F.col("a").alias("old"), F.col("first.node").alias("new")), "moves"
        )
        nodes = save_and_reread(moved(nodes, "component", moves), "nodes")
        links = save_and_reread(moved(moved(links, "a", moves), "b", moves).where("a != b").distinct(), "links")
    return save_and_reread(moved(nodes, "component", links.coalesce(1).mapInArrow(settle, "old long, new long")), "nodes")
