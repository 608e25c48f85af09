"""Approximate nearest neighbours by cosine, from a neighbour graph built by NN-descent.

The graph starts with neighbours found in random buckets. Each round then joins
every vector with its neighbours' neighbours: the vectors that point to one
another through a common vector are compared, and each keeps the best it has
seen. A query walks the finished graph greedily, always looking at the
neighbours of the best vectors found so far, until none of them is new.
Equal vectors are one node, so copies cost nothing and hide nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmark.llm.tables import save_and_reread

#: Most vectors that are compared with each other at once.
CHUNK = 256
#: Most neighbours, in either direction, that meet at one node in one comparison.
MEETING = 64
#: The graph is built in single precision. A walk scores in double precision, as its best are the answers:
#: among slightly different copies, cosines differ by less than coarser numbers can tell.
SINGLE, DOUBLE = "<f4", "<f8"


def usable_vectors(table: DataFrame) -> DataFrame:
    """(vec_id, vector) without vectors that have no direction: null, zero, or with null or non-finite components.

    Where lengths differ, the most frequent one counts and the others are left out.
    """
    vector = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col("vec_id").cast("long"), vector.alias("vector")).where("vec_id IS NOT NULL AND vector IS NOT NULL")
    rows = rows.where(finite & F.exists("vector", lambda x: x != 0))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    return rows.where(F.size("vector") == (sizes[0]["size"] if sizes else 0))


def unit_vectors(batch: pa.Array) -> np.ndarray:
    """A list column of equal lengths as rows of length one."""
    rows = batch.flatten().to_numpy().reshape(len(batch), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def packed(rows: np.ndarray, kind: str) -> pa.Array:
    return pa.array([row.tobytes() for row in rows.astype(kind)], pa.binary())


def unpacked(column: pa.Array, kind: str = SINGLE) -> np.ndarray:
    data = b"".join(column.to_pylist())
    return np.frombuffer(data, kind).reshape(len(column), -1) if len(column) else np.zeros((0, 1), kind)


def best_pairs(nodes: np.ndarray, vectors: np.ndarray, floor: np.ndarray, keep: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each vector its `keep` nearest of the others, if nearer than its floor, as arrays (node, neighbour, score)."""
    scores = vectors @ vectors.T
    scores[nodes[:, None] == nodes[None, :]] = -np.inf
    keep = min(keep, len(nodes) - 1)
    if keep > 0:
        nearest = np.argpartition(-scores, keep - 1, axis=1)[:, :keep]
        found = np.take_along_axis(scores, nearest, axis=1)
        row, column = np.nonzero((found > floor[:, None]) & np.isfinite(found))
        yield nodes[row], nodes[nearest[row, column]], found[row, column]


def compare_members(groups: DataFrame, keep: int) -> DataFrame:
    """Compare the members of each row of `groups` (members: array of node, vector, floor) with each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("members")
            members, offsets = lists.flatten(), np.cumsum([0, *lists.value_lengths().to_pylist()])
            nodes, floor = members.field("node").to_numpy(), members.field("floor").to_numpy()
            vectors = unpacked(members.field("vector"))
            found = [x for a, b in zip(offsets, offsets[1:], strict=False) for x in best_pairs(nodes[a:b], vectors[a:b], floor[a:b], keep)]
            if found:
                columns = [pa.array(np.concatenate(column)) for column in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["node", "neighbour", "score"])

    return groups.select("members").mapInArrow(run, "node long, neighbour long, score float")


def keep_best(edges: DataFrame, degree: int) -> DataFrame:
    best = Window.partitionBy("node").orderBy(F.desc("score"), "neighbour")
    unique = edges.groupBy("node", "neighbour").agg(F.max("score").alias("score"))
    return unique.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= degree).drop("rank")


def first_neighbours(nodes: DataFrame, count: int, degree: int, tables: int = 3) -> DataFrame:
    """Edges between vectors on the same side of random planes; large buckets are dealt out in chunks."""
    planes = max(0, (count // (CHUNK // 2)).bit_length() - 1)

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = unpacked(batch.column("vector"))
            for table in range(tables):
                normals = np.random.default_rng(table).standard_normal((vectors.shape[1], planes)).astype(np.float32)
                sides = (vectors @ normals > 0) @ (1 << np.arange(planes, dtype=np.int64))
                names = ["bucket", "node", "vector"]
                yield pa.RecordBatch.from_arrays([pa.array(sides * tables + table), batch.column("node"), batch.column("vector")], names=names)

    placed = nodes.mapInArrow(buckets, "bucket long, node long, vector binary")
    sizes = placed.groupBy("bucket").agg(F.ceil(F.count("*") / CHUNK).alias("chunks"))
    chunk = F.pmod(F.xxhash64("node"), F.col("chunks"))
    member = F.struct("node", "vector", F.lit(-2.0).cast("float").alias("floor"))
    groups = placed.join(sizes, "bucket").groupBy("bucket", chunk.alias("chunk")).agg(F.collect_list(member).alias("members"))
    return keep_best(compare_members(groups, degree), degree)


def build_graph(nodes: DataFrame, degree: int = 32, rounds: int = 6, settled: float = 0.01) -> DataFrame:
    """(node, neighbour, score) with up to `degree` neighbours for each of `nodes` (node, vector in packed form).

    Ends after `rounds`, or when a round changes fewer than `settled` of all edges.
    """
    count = nodes.count()
    edges = save_and_reread(first_neighbours(nodes, count, degree), "edges")
    for _ in range(rounds):
        floors = edges.groupBy("node").agg(F.when(F.count("*") >= degree, F.min("score")).otherwise(F.lit(-2.0)).cast("float").alias("floor"))
        either = edges.select(F.col("node").alias("centre"), F.col("neighbour").alias("node"), "score").unionByName(
            edges.select(F.col("neighbour").alias("centre"), "node", "score")
        )
        near = Window.partitionBy("centre").orderBy(F.desc("score"), "node")
        meeting = either.distinct().withColumn("chunk", F.floor((F.row_number().over(near) - 1) / MEETING)).drop("score")
        members = meeting.join(nodes.join(floors, "node"), "node")
        groups = members.groupBy("centre", "chunk").agg(F.collect_list(F.struct("node", "vector", "floor")).alias("members"))
        better = keep_best(edges.unionByName(compare_members(groups, degree // 2)), degree)
        better = save_and_reread(better, "edges")
        changed = better.join(edges, ["node", "neighbour"], "left_anti").count()
        edges = better
        if changed <= settled * degree * count:
            break
    return edges


def walk(graph: DataFrame, nodes: DataFrame, queries: DataFrame, pool: int, steps: int = 20) -> DataFrame:
    """(query_id, node) for the `pool` best nodes that a greedy walk finds for each of `queries` (query_id, vector, start).

    Vectors are in packed form, in double precision.
    """
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "node")

    def scored(pairs: DataFrame) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = np.einsum("ij,ij->i", unpacked(batch.column("wanted"), DOUBLE), unpacked(batch.column("vector"), DOUBLE))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("query_id"), batch.column("node"), pa.array(scores)], names=["query_id", "node", "score"]
                )

        wanted = queries.select("query_id", F.col("vector").alias("wanted"))
        return pairs.join(nodes, "node").join(wanted, "query_id").select("query_id", "node", "wanted", "vector").mapInArrow(
            run, "query_id long, node long, score double"
        )

    start = scored(queries.select("query_id", F.col("start").alias("node")))
    found = save_and_reread(start.withColumn("seen", F.lit(False)), "walk")
    for _ in range(steps):
        fresh = found.where("NOT seen").select("query_id", "node")
        if fresh.isEmpty():
            break
        next_nodes = fresh.join(graph, "node").select("query_id", F.col("neighbour").alias("node")).distinct()
        new = scored(next_nodes.join(found, ["query_id", "node"], "left_anti")).withColumn("seen", F.lit(False))
        both = found.withColumn("seen", F.lit(True)).unionByName(new)
        found = save_and_reread(both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= pool).drop("rank"), "walk")
    return found.select("query_id", "node")


def cosine(a: str, b: str) -> Column:
    def dot(x: str, y: str) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, product: total + product)

    return dot(a, b) / (F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def nearest(table: DataFrame, is_query: Column, k: int = 5, degree: int = 32, pool: int = 128) -> DataFrame:
    """(query_id, rank, vec_id, score): the `k` nearest other rows for each row of `table` (vec_id, embedding) that `is_query` picks.

    Every usable row is indexed; rows without a direction (see usable_vectors)
    are neither found nor asked for. Scores are cosines of the original vectors
    in double precision; ties go to the smaller vec_id. With `k` rows or fewer
    beside the query, all of them are returned. A repeated vec_id counts once
    for each different vector. Other columns are ignored.
    """
    rows = usable_vectors(table).distinct()
    copies = Window.partitionBy("vector").orderBy("vec_id")
    # Of equal vectors, a query can need the first k beside itself.
    rows = rows.withColumns({"node": F.min("vec_id").over(Window.partitionBy("vector")), "copy": F.row_number().over(copies)})
    rows = save_and_reread(rows.withColumn("asked", is_query), "vectors")
    found_rows = rows.where(F.col("copy") <= k + 1).select("node", "vec_id", "vector")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                units = unit_vectors(batch.column("vector"))
                columns = [batch.column("node"), packed(units, SINGLE), packed(units, DOUBLE)]
                yield pa.RecordBatch.from_arrays(columns, names=["node", "single", "double"])

    both = rows.where("copy = 1").select("node", "vector").mapInArrow(pack, "node long, single binary, double binary")
    both = save_and_reread(both, "nodes")
    nodes = both.select("node", F.col("double").alias("vector"))
    graph = build_graph(both.select("node", F.col("single").alias("vector")), degree)
    asked = rows.where("asked").select(F.col("vec_id").alias("query_id"), "node", F.col("vector").alias("wanted"))
    starts = asked.select("node").distinct()
    walked = walk(graph, nodes, starts.join(nodes, "node").select(F.col("node").alias("query_id"), "vector", F.col("node").alias("start")), pool)
    answers = (
        asked.join(walked.select(F.col("query_id").alias("node"), F.col("node").alias("found")), "node")
        .drop("node")
        .join(found_rows.withColumnRenamed("node", "found"), "found")
        .where("vec_id != query_id")
        .select("query_id", "vec_id", cosine("wanted", "vector").alias("score"))
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
