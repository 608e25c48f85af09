"""Reading the corpus tables and saving intermediate results where every executor can read them."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from trailmark.session import fresh_workspace
from trailmark.sources.files import open_folder
from trailmark.sources.tables import read_table


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


#: Lets Spark delete the shuffle files of a write once it is done, as its result is read from the new files.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_saved: dict[str, DataFrame] = {}  # what save_and_reread has written and nobody has removed, by folder


def save_and_reread(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder under the shared checkpoint folder and read it from there.

    Later steps then start from files that survive the loss of an executor,
    and nothing before this point runs twice.
    """
    spark = df.sparkSession
    path = fresh_workspace(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    _saved[path] = spark.read.schema(df.schema).parquet(path)
    return _saved[path]


def discard(*tables: DataFrame) -> None:
    """Remove the files of tables from save_and_reread that nothing will read again."""
    for path in [path for path, saved in _saved.items() if any(saved is table for table in tables)]:
        system, folder = open_folder(_saved.pop(path).sparkSession, path)
        system.delete(folder, True)


@contextmanager
def only_last_saved() -> Iterator[None]:
    """Of what save_and_reread writes inside, keep only the last once that is done."""
    before = set(_saved)
    yield
    *rest, _ = (table for path, table in _saved.items() if path not in before)
    discard(*rest)


def tokenizer_definition(path: str) -> str:
    """The text of a tokenizer file; a bare file name is looked up in the folder TOKENIZER_DIR names."""
    if not os.path.dirname(path):
        path = os.path.join(os.environ["TOKENIZER_DIR"], path)
    with open(path, encoding="utf-8") as file:
        return file.read()
