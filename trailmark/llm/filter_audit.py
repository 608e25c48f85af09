"""How document filters interact: what each would remove in every order they can be applied in.

After some of the filters have run, what is left depends only on which ones
ran. So the orders are paths through the lattice of sets of filters, and each
step of an order is an edge of it. Documents are counted once by the set of
filters they fail. The counts are then summed for each edge, of which there are
far fewer than steps. The number of orders that reach an edge's lower set,
times the number that leave its upper one, says how many orders use the edge:
the weight of its removals in a filter's Shapley value.
"""

from __future__ import annotations

from itertools import permutations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MOST_FILTERS = 8
WHITE_SPACE = r"[ \t-\r]+"


class Edge(NamedTuple):
    """Filter `bit` applied after the filters in `before`, which happens in `orders` of all orders."""

    before: int
    bit: int
    orders: int


def lattice_edges(n: int) -> list[Edge]:
    """Every edge of the lattice of sets of n filters (sets are bit masks), with the paths through it."""
    bits, everything = [1 << k for k in range(n)], (1 << n) - 1
    reaching, leaving = [0] * (everything + 1), [0] * (everything + 1)
    reaching[0] = leaving[everything] = 1
    for state in range(everything + 1):
        for bit in bits:
            if not state & bit:
                reaching[state | bit] += reaching[state]
    for state in range(everything, -1, -1):
        for bit in bits:
            if not state & bit:
                leaving[state] += leaving[state | bit]
    return [Edge(s, bit, reaching[s] * leaving[s | bit]) for s in range(everything + 1) for bit in bits if not s & bit]


def order_steps(names: str) -> list[tuple[str, int, int, int]]:
    """(order, step, before, bit) for each step of each order of the filters."""
    rows = []
    for order in permutations(range(len(names))):
        before = 0
        for step, k in enumerate(order, 1):
            rows.append(("".join(names[i] for i in order), step, before, 1 << k))
            before |= 1 << k
    return rows


def text_filters(min_words: int = 200, min_distinct: int = 50, max_capitals: int = 3, symbols: str = "[#$%&*|]") -> dict[str, Column]:
    """Conditions that fail a text: A few words, B under `min_distinct` % different words,
    C over `max_capitals` % capital letters A to Z, D a symbol."""
    text = F.coalesce("text", F.lit(""))

    def wordy(words: Column) -> Column:
        few = F.size(words) < min_words
        repetitive = 100 * F.size(F.array_distinct(words)).cast("long") < min_distinct * F.size(words).cast("long")
        return F.struct(few.alias("few"), repetitive.alias("repetitive"))

    words = F.transform(F.array(F.array_remove(F.split(text, WHITE_SPACE), "")), wordy)[0]
    capitals = F.regexp_count(text, F.lit("[A-Z]")).cast("long")
    return {
        "A": words["few"],
        "B": words["repetitive"],
        "C": 100 * capitals > max_capitals * F.char_length(text),
        "D": text.rlike(symbols),
    }


def count_failures(docs: DataFrame, labels: DataFrame, part: str, filters: dict[str, Column]) -> DataFrame:
    """(part, fails, n, good, toxic): documents by the set of filters they fail, the last one being that for copies."""
    fails = sum((F.when(fail, 1 << k).otherwise(0) for k, fail in enumerate(filters.values())), F.lit(0))
    slim = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc_id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        fails.alias("fails"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("text_key"),
    )
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *(F.coalesce(F.max((F.col(source) == 1).cast("int")), F.lit(0)).alias(name) for source, name in (("quality", "good"), ("toxic", "toxic")))
    )
    marked = slim.join(marks, "doc_id", "left").fillna(0, subset=["good", "toxic"])

    # The documents of one text are counted per part, with its smallest doc_id apart, so that no text gathers its copies in one task.
    alike = marked.groupBy("doc_id", "text_key", "part", "fails", "good", "toxic").agg(F.count("*").alias("n"))
    counts = [F.col("n"), (F.col("n") * F.col("good")).alias("good"), (F.col("n") * F.col("toxic")).alias("toxic")]
    per_text = (
        alike.select("doc_id", "text_key", "part", "fails", *counts)
        .groupBy("text_key", "part", "fails")
        .agg(*(F.sum(x).alias(x) for x in ("n", "good", "toxic")), F.min(F.struct("doc_id", "n", "good", "toxic")).alias("lead"))
    )
    # By now a text has one row for each part it is in.
    first = F.min("lead.doc_id").over(Window.partitionBy("text_key"))
    is_first = F.col("lead.doc_id") == F.col("first_id")
    split = per_text.withColumn("first_id", first).select(
        "part",
        F.inline(
            F.array(
                F.struct("fails", *(F.when(is_first, F.col(f"lead.{x}")).otherwise(0).alias(x) for x in ("n", "good", "toxic"))),
                F.struct(
                    F.col("fails").bitwiseOR(F.lit(1 << len(filters))).alias("fails"),
                    *((F.col(x) - F.when(is_first, F.col(f"lead.{x}")).otherwise(0)).alias(x) for x in ("n", "good", "toxic")),
                ),
            )
        ),
    )
    return split.groupBy("part", "fails").agg(*(F.sum(x).alias(x) for x in ("n", "good", "toxic")))


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang", filters: dict[str, Column] | None = None, copies: str = "E") -> DataFrame:
    """What every filter does to each part of `docs` at every step of every order.

    `filters` maps one-letter names to conditions on the columns of `docs` that
    fail a document; by default those of text_filters. One more, named by
    `copies`, fails a document whose text a smaller doc_id has, in any part. At
    most MOST_FILTERS in all, since n filters have n! orders.

    Returns part, filter_order, step, and for the filter at that step: kept
    (documents left after it), removed, redundant (failing it, but removed
    before), unique_fails (failing no other), good_lost and toxic_lost (removed
    documents that `labels` calls quality 1 or toxic 1) and shapley (documents it
    removes, summed over all orders).

    A null text is an empty one, a null part the empty string, and a null
    condition passes. A document without a doc_id counts as the last one. Each
    repeated row counts, and repeated labels are combined. An empty table gives no rows.
    """
    filters = text_filters() if filters is None else filters
    names = "".join(filters) + copies
    if len(names) > MOST_FILTERS or len(set(names)) != len(filters) + 1:
        raise ValueError(f"at most {MOST_FILTERS} filters, each named by one letter of its own")
    spark = docs.sparkSession
    edges = F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in edge._asdict().items())) for edge in lattice_edges(len(names))))
    fails, before, bit = F.col("fails"), F.col("before"), F.col("bit")
    failed = fails.bitwiseAND(bit) != 0
    gone = fails.bitwiseAND(before) != 0

    def total(condition: Column, value: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(value)).otherwise(0))

    per_edge = (
        count_failures(docs, labels, part, filters)
        .select("part", "fails", "n", "good", "toxic", F.inline(edges))
        .groupBy("part", "before", "bit", "orders")
        .agg(
            total(~gone & ~failed).alias("kept"),
            total(~gone & failed).alias("removed"),
            total(gone & failed).alias("redundant"),
            total(fails == bit).alias("unique_fails"),
            total(~gone & failed, "good").alias("good_lost"),
            total(~gone & failed, "toxic").alias("toxic_lost"),
        )
    )
    shapley = F.expr("sum(removed * orders) OVER (PARTITION BY part, bit)").alias("shapley")
    steps = spark.createDataFrame(order_steps(names), "filter_order string, step int, before int, bit int")
    measures = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    return per_edge.select("*", shapley).join(F.broadcast(steps), ["before", "bit"]).select("part", "filter_order", "step", *measures)
