"""Near-duplicate vectors, found with a flat graph that is built in pieces and searched as a whole.

1. Vectors are dealt to cells around randomly picked pivots. Cells overlap:
   each vector is in several. A group of near copies gets its share of the
   pivots, so it is spread over cells however large it is.
2. Within a cell every vector keeps a few neighbours, pruned so that none
   stands behind another one. The lists that a vector got in its cells are
   united, which joins the cells to one graph.
3. Wider, overlapping regions of that graph are searched greedily from the
   medoids of their cells, for links that no cell had whole. A search widens
   its range while everything it holds is linked and it still meets new groups.
4. Vectors of a group are compared in double precision to count their links,
   and a sample is compared with all vectors. If too few of its links were
   found, everything is done again with more overlap.

Only connections leave a task, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailmark.llm.components import connected
from trailmark.llm.neighbour_graph import DOUBLE, packed, unit_vectors, unpacked, usable_vectors
from trailmark.llm.tables import save_and_reread

TILE = 512
#: Room for rounding, so that equal directions always count as linked at a cosine of 1.
ROUNDING = 1e-12


def vectors_of(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    column = table.column("vector")
    return unpacked(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column, DOUBLE)


def deal(nodes: DataFrame, pivots: np.ndarray, overlap: int, name: str) -> DataFrame:
    """Each of `nodes` once for each of its `overlap` nearest pivots, in a column `name`; `nearest` marks the first."""
    shared = nodes.sparkSession.sparkContext.broadcast(pivots)  # bounded by max_pivots
    keep = min(overlap, len(pivots))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = max(1, (1 << 22) // len(shared.value))
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                scores = vectors_of(part) @ shared.value.T
                near = np.argpartition(-scores, keep - 1, axis=1)[:, :keep]
                best = near == scores.argmax(axis=1)[:, None]
                copied = part.take(pa.array(np.repeat(np.arange(part.num_rows), keep)))
                columns = [*copied.columns, pa.array(near.ravel()), pa.array(best.ravel())]
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, name, "nearest"])

    return nodes.mapInArrow(run, T.StructType([*nodes.schema.fields]).add(name, "long").add("nearest", "boolean"))


def pruned_neighbours(vectors: np.ndarray, degree: int, pool: int, slack: float = 1.2) -> np.ndarray:
    """For each vector the positions of up to `degree` others, filled up with -1.

    Candidates are the `pool` nearest and some from anywhere. The nearest is
    kept and rules out those it is closer to, by `slack`, than the vector is.
    """
    n = len(vectors)
    out = np.full((n, degree), -1)
    pool, anywhere = min(pool, n - 1), np.arange(min(degree, n))
    for at in range(0, n if n > 1 else 0, TILE):
        rows = np.arange(at, min(n, at + TILE))
        scores = vectors[rows] @ vectors.T
        scores[np.arange(len(rows)), rows] = -np.inf
        near = np.argpartition(-scores, pool - 1, axis=1)[:, :pool]
        found = np.concatenate([near, np.broadcast_to(anywhere, (len(rows), len(anywhere)))], axis=1)
        far = 1 - np.take_along_axis(scores, found, axis=1)  # infinite for the vector itself
        candidates = vectors[found]
        for k in range(degree):
            best = far.argmin(axis=1)
            open_ = np.isfinite(far[np.arange(len(rows)), best])
            if not open_.any():
                break
            chosen = found[np.arange(len(rows)), best]
            out[rows[open_], k] = chosen[open_]
            between = 1 - np.einsum("rcd,rd->rc", candidates, vectors[chosen])
            far[(slack * between <= far) | (found == chosen[:, None])] = np.inf
    return out


def smallest_linked(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """For each vector the smallest position that links lead to."""
    label = np.arange(len(vectors))
    while True:
        new = label.copy()
        for at in range(0, len(vectors), TILE):
            linked = vectors[at : at + TILE] @ vectors.T >= cosine - ROUNDING
            new[at : at + TILE] = np.minimum(label[at : at + TILE], np.where(linked, label, len(label)).min(axis=1))
        new = new[new]
        if (new == label).all():
            return label
        label = new


def build_cells(nodes: DataFrame, pivots: np.ndarray, overlap: int, cosine: float, degree: int, pool: int) -> DataFrame:
    """(node, neighbours, medoid, linked) for each of `nodes` (node, vector) in each of its cells.

    `linked` is a node of the cell that links lead to, the same for all that are connected there.
    """

    def build(table: pa.Table) -> pa.Table:
        ids, vectors = table.column("node").to_numpy(), vectors_of(table)
        near = pruned_neighbours(vectors, degree, pool)
        lists = pa.ListArray.from_arrays(np.concatenate([[0], (near >= 0).sum(axis=1).cumsum()]).astype(np.int32), pa.array(ids[near[near >= 0]]))
        medoid = np.arange(len(ids)) == (vectors @ vectors.sum(axis=0)).argmax()
        columns = [pa.array(ids), lists, pa.array(medoid), pa.array(ids[smallest_linked(vectors, cosine)])]
        return pa.Table.from_arrays(columns, names=["node", "neighbours", "medoid", "linked"])

    cells = deal(nodes.select("node", "vector"), pivots, overlap, "cell")
    return cells.groupBy("cell").applyInArrow(build, "node long, neighbours array<long>, medoid boolean, linked long")


class Region:
    """A part of the graph with everything a search needs; positions of -1 stand for nothing."""

    def __init__(self, table: pa.Table):
        self.ids = table.column("node").to_numpy()
        self.vectors = np.pad(vectors_of(table), ((0, 1), (0, 0)))
        self.group = table.column("group").to_numpy()
        medoids = np.flatnonzero(table.column("medoid").to_numpy())
        self.starts = medoids if len(medoids) else np.zeros(1, np.int64)
        lists = table.column("neighbours").combine_chunks()
        lengths, values = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
        order = np.argsort(self.ids)
        place = order[np.minimum(np.searchsorted(self.ids, values, sorter=order), len(order) - 1)]
        self.neighbours = np.full((len(self.ids) + 1, max(1, lengths.max(initial=0))), -1)
        self.neighbours[:-1][np.arange(self.neighbours.shape[1]) < lengths[:, None]] = np.where(self.ids[place] == values, place, -1)

    def search(self, queries: np.ndarray, cosine: float, width: int, known: int = -1) -> np.ndarray:
        """Pairs of groups that links between `queries` and what they find connect, as rows (group, group).

        Each query holds the `width` best vectors seen and looks at the
        neighbours of the best unused ones until all are used. Those that hold
        nothing but links start again with twice the width, as long as that
        adds to the number of groups, `known` so far.
        """
        wanted, row = self.vectors[queries], np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.vectors)), bool)
        seen[:, -1] = True
        held, score = np.full((len(queries), width), -1), np.full((len(queries), width), -np.inf)
        unused = np.zeros(held.shape, bool)
        looked = np.broadcast_to(self.starts, (len(queries), len(self.starts)))
        while looked.size:
            looked = np.sort(looked, axis=1)
            fresh = ~seen[row, looked]
            fresh[:, 1:] &= looked[:, 1:] != looked[:, :-1]
            seen[row, looked] = True
            new = np.where(fresh, np.einsum("qd,qkd->qk", wanted, self.vectors[looked]), -np.inf)
            held, score, unused = (np.concatenate(x, axis=1) for x in ((held, looked), (score, new), (unused, fresh)))
            best = np.argpartition(-score, width - 1, axis=1)[:, :width]
            held, score, unused = (np.take_along_axis(x, best, axis=1) for x in (held, score, unused))
            if not unused.any():
                break
            used = np.argsort(np.where(unused, -score, np.inf), axis=1)[:, :4]
            looked = self.neighbours[np.where(unused[row, used], held[row, used], -1)].reshape(len(queries), -1)
            unused[row, used] = False
        linked = score >= cosine - ROUNDING
        groups = np.where(linked, self.group[np.minimum(held, len(self.group) - 1)], self.group[queries][:, None])
        pairs = np.unique(np.stack([np.repeat(self.group[queries], width), groups.ravel()], axis=1), axis=0)
        met = 1 + (np.diff(np.sort(groups, axis=1), axis=1) != 0).sum(axis=1)
        wider = np.flatnonzero(linked.all(axis=1) & (met > known))
        for count in np.unique(met[wider]).tolist():
            pairs = np.concatenate([pairs, self.search(queries[wider[met[wider] == count]], cosine, 2 * width, count)])
        return pairs[pairs[:, 0] != pairs[:, 1]]


def search_regions(graph: DataFrame, pivots: np.ndarray, cosine: float, width: int) -> DataFrame:
    """Links (a, b) between groups of `graph` (node, vector, group, medoid, neighbours), found by searching regions of it."""

    def run(table: pa.Table) -> pa.Table:
        region = Region(table)
        queries = np.flatnonzero(table.column("nearest").to_numpy())
        found = [region.search(queries[at : at + TILE], cosine, width) for at in range(0, len(queries), TILE)]
        pairs = np.concatenate([np.zeros((0, 2), np.int64), *found])
        groups, ends = np.unique(pairs, return_inverse=True)
        a, b, label = *ends.reshape(-1, 2).T, np.arange(len(groups))
        while (label[a] != label[b]).any():  # every group ends with the smallest one it is connected to
            low = np.minimum(label[a], label[b])
            np.minimum.at(label, a, low)
            np.minimum.at(label, b, low)
            label = label[label]
        return pa.Table.from_arrays([pa.array(groups), pa.array(groups[label])], names=["a", "b"])

    return deal(graph, pivots, 2, "region").groupBy("region").applyInArrow(run, "a long, b long")


def count_links(grouped: DataFrame, cosine: float, block: int) -> DataFrame:
    """(node, n_links): vectors linked to each of `grouped` (node, group, copies, vector) in groups of several, itself included.

    Groups of more than `block` vectors are dealt to blocks, each pair of which
    is one task; smaller groups share tasks.
    """
    sizes = grouped.groupBy("group").agg(F.count("*").alias("size")).where("size > 1").withColumn("blocks", F.ceil(F.col("size") / block))
    bundles = max(1, (sizes.agg(F.sum("size")).first()[0] or 0) // block)
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    task = F.when(F.col("blocks") > 1, F.col("group")).otherwise(F.pmod(F.xxhash64("group"), F.lit(bundles)))
    placed = (
        grouped.join(sizes, "group")
        .withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))})
        .withColumns({"task": task, "large": F.col("blocks") > 1, "low": F.least("own", "other"), "high": F.greatest("own", "other")})
    )

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("group")
        group, own, low, high, copies = (table.column(x).to_numpy() for x in ("group", "own", "low", "high", "copies"))
        vectors, counts = vectors_of(table), np.zeros(len(group), np.int64)
        for members in np.split(np.arange(len(group)), np.flatnonzero(np.diff(group)) + 1):
            first, second = members[(own == low)[members]], members[(own == high)[members]]
            sides = [(first, second)] if low[0] == high[0] else [(first, second), (second, first)]
            for left, right in sides:
                for at in range(0, len(left), TILE):
                    part = left[at : at + TILE]
                    counts[part] = (vectors[part] @ vectors[right].T >= cosine - ROUNDING) @ copies[right]
        return pa.Table.from_arrays([table.column("node"), pa.array(counts)], names=["node", "n_links"])

    found = placed.groupBy("large", "task", "low", "high").applyInArrow(run, "node long, n_links long")
    return found.groupBy("node").agg(F.sum("n_links").alias("n_links"))


def measured_recall(nodes: DataFrame, counted: DataFrame, cosine: float, sample: int) -> float:
    """Share of the links of `sample` nodes, compared with all `nodes`, that `counted` (node, n_links) has."""
    picked = nodes.join(counted, "node").orderBy(F.xxhash64("node")).limit(sample).select("n_links", "vector").toArrow()
    shared = nodes.sparkSession.sparkContext.broadcast(vectors_of(picked))  # `sample` vectors

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, TILE):
                part = batch.slice(at, TILE)
                counts += part.column("copies").to_numpy() @ (vectors_of(part) @ shared.value.T >= cosine - ROUNDING)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], names=["place", "n"])

    true = nodes.select("copies", "vector").mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()
    links = sum(row.n - 1 for row in true)
    return picked.column("n_links").to_numpy().sum() / links if links else 1.0


def similar_vectors(
    table: DataFrame,
    cosine: float = 0.95,
    cell: int = 512,
    region: int = 4096,
    degree: int = 16,
    overlap: int = 3,
    min_recall: float = 0.98,
    max_pivots: int = 1 << 16,
    block: int = 8192,
    sample: int = 1024,
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of `table` (vec_id, embedding).

    Two vectors are linked if their cosine, in double precision, is `cosine` or
    more. n_links counts the other rows a row is linked with, component_id is
    the smallest vec_id that links lead to, itself included, and `kept` marks
    the row that has it. All links that are counted are real. Some may be
    missed: the share found is measured on `sample` vectors against all, and
    the search repeated with more `overlap` until it is `min_recall` or more.

    `cell` and `region` are the numbers of vectors aimed at in the two kinds of
    parts, which grow once there are `max_pivots` of them. Null and zero
    vectors, those with null or non-finite components or of another length than
    most, and rows without a vec_id are linked with nothing. Equal vectors are
    handled as one; repeated rows count one by one. Other columns are ignored,
    and an empty table gives no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = [batch.column("node"), batch.column("copies"), packed(unit_vectors(batch.column("vector")), DOUBLE)]
                yield pa.RecordBatch.from_arrays(columns, names=["node", "copies", "vector"])

    usable = usable_vectors(table)
    distinct = usable.groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    distinct = save_and_reread(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct_vectors")
    nodes = save_and_reread(distinct.select("node", "copies", "vector").mapInArrow(pack, "node long, copies long, vector binary"), "unit_vectors")
    count = nodes.count()
    pivots = vectors_of(nodes.orderBy(F.xxhash64("node", F.lit(1))).limit(min(max_pivots, count // cell + 1)).select("vector").toArrow())
    answers = None
    while count and answers is None:
        cells = save_and_reread(build_cells(nodes, pivots, overlap, cosine, degree, 2 * degree), "cells")
        links = cells.select(F.col("node").alias("a"), F.col("linked").alias("b"))
        graph = cells.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"), F.max("medoid").alias("medoid"))
        groups = connected(links).select(F.col("node"), F.col("component").alias("group"))
        with_groups = nodes.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
        searched = with_groups.select("node", "vector", "group").join(graph, "node")
        more = save_and_reread(search_regions(searched, pivots[: count // region + 1], cosine, 2 * degree), "links_between_groups")
        if not more.where("a != b").isEmpty():
            joined = connected(more).select(F.col("node").alias("group"), "component")
            with_groups = with_groups.join(joined, "group", "left").withColumn("group", F.coalesce("component", "group")).drop("component")
        with_groups = save_and_reread(with_groups.select("node", "group", "copies", "vector"), "groups")
        links_of = with_groups.join(count_links(with_groups, cosine, block), "node", "left")
        links_of = links_of.select("node", "group", (F.coalesce("n_links", "copies") - 1).alias("n_links"))
        found = save_and_reread(links_of, "link_counts")
        if overlap >= len(pivots) or measured_recall(nodes, found.select("node", "n_links"), cosine, sample) >= min_recall:
            smallest = found.join(distinct.select("node", "first_id"), "node").groupBy("group").agg(F.min("first_id").alias("component_id"))
            answers = found.join(smallest, "group").select("node", "n_links", "component_id")
        overlap *= 2

    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: x.cast("double")).alias("vector"))
    if answers is None:
        answers = table.sparkSession.createDataFrame([], "node long, n_links long, component_id long")
    by_vector = distinct.select("vector", "node").join(answers, "node").drop("node")
    known = F.col("vec_id").isNotNull()
    result = rows.join(by_vector, "vector", "left").select(
        "vec_id",
        F.when(known, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        F.when(known, F.coalesce("component_id", "vec_id")).alias("component_id"),
    )
    return result.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
