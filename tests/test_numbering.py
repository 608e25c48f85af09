"""Row numbers under an order equal the positions in a plain sort."""

from __future__ import annotations

from pyspark.sql import functions as F

from trailmark.operators.numbering import number_rows


def test_numbers_follow_the_order(spark):
    values = [(i * 7919 % 1000, None if i % 50 == 0 else f"t{i % 13}") for i in range(5000)]
    df = spark.createDataFrame(values, "a long, b string").repartition(7)
    numbered = number_rows(df, [F.desc("a"), F.asc_nulls_last("b")], "n").collect()
    assert sorted(r.n for r in numbered) == list(range(5000))
    by_number = [(r.a, r.b) for r in sorted(numbered, key=lambda r: r.n)]
    assert by_number == sorted(values, key=lambda v: (-v[0], v[1] is None, v[1] or ""))


def test_rows_that_are_all_equal_are_spread_and_numbered(spark):
    df = spark.range(0, 20_000, numPartitions=8).select(F.lit("same").alias("x"))
    numbered = number_rows(df, [F.asc("x")], "n")
    assert numbered.select("n").distinct().count() == 20_000
    assert numbered.agg(F.min("n"), F.max("n")).first() == (0, 19_999)


def test_no_rows(spark):
    assert number_rows(spark.createDataFrame([], "x string"), [F.asc("x")], "n").collect() == []
