"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Each batch of changes becomes one small folder of sums under the rollup's
path. A batch counts from the moment its commit file exists, and that file is
created once only and whole, so a batch that is sent again, or retried after a crash,
changes nothing. Totals are the sums of all committed batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.llm.piece_encoding import encoder
from trailmark.sources.files import create_once, names_in, read_text

KEYS = ("source", "lang", "tokenizer_version")
SUMS = "source string, lang string, tokenizer_version string, documents long, tokens long"


def count_tokens(docs: DataFrame, definition: str, tokenizer_version: str) -> DataFrame:
    """(doc_id, source, lang, tokenizer_version, n_tokens) for every row of `docs`; a null text has no tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one vocabulary file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = encoder(shared.value).encode([text or "" for text in batch.column("text").to_pylist()])
            counts = pa.array([len(ids) // 4 for ids in encoded], pa.int64())
            kept = [batch.column(name) for name in ("doc_id", "source", "lang")]
            yield pa.RecordBatch.from_arrays([*kept, counts], names=["doc_id", "source", "lang", "n_tokens"])

    counted = docs.select(F.col("doc_id").cast("long"), "source", "lang", "text").mapInArrow(
        run, "doc_id long, source string, lang string, n_tokens long"
    )
    return counted.select("doc_id", "source", "lang", F.lit(tokenizer_version).alias("tokenizer_version"), "n_tokens")


def inserts(counts: DataFrame) -> DataFrame:
    """Changes that add the counted documents."""
    return counts.select(*KEYS, F.lit(1).cast("long").alias("documents"), F.col("n_tokens").alias("tokens"))


def deletes(counts: DataFrame) -> DataFrame:
    """Changes that take the counted documents out again."""
    return counts.select(*KEYS, F.lit(-1).cast("long").alias("documents"), (-F.col("n_tokens")).alias("tokens"))


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace the counts of documents, which may also change source, language or version."""
    return deletes(before).unionByName(inserts(after))


def _commits(spark: SparkSession, rollup: str) -> dict[str, str]:
    """Folder of sums by committed batch."""
    return {name: read_text(spark, f"{rollup}/commits/{name}") for name in names_in(spark, f"{rollup}/commits")}


def commit_batch(spark: SparkSession, rollup: str, batch_id: str, changes: DataFrame) -> bool:
    """Add one batch of changes to the rollup at `rollup`; False if the batch was there already.

    Changes are summed before they are shuffled, so a source that holds most
    rows costs no more than another. Null keys form groups of their own, null
    counts add nothing and an empty batch is committed without effect.
    """
    name = "batch-" + quote(batch_id, safe="")
    if name in _commits(spark, rollup):
        return False
    folder = f"sums/{name}-{uuid.uuid4().hex}"
    sums = changes.groupBy(*KEYS).agg(*(F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in ("documents", "tokens")))
    sums.where("documents != 0 OR tokens != 0").coalesce(1).write.parquet(f"{rollup}/{folder}")
    return create_once(spark, f"{rollup}/commits/{name}", folder)  # False if another writer was faster


def totals(spark: SparkSession, rollup: str) -> DataFrame:
    """(source, lang, tokenizer_version, documents, tokens) over all committed batches; groups without documents are left out."""
    folders = [f"{rollup}/{folder}" for folder in _commits(spark, rollup).values()]
    sums = spark.read.schema(SUMS).parquet(*folders) if folders else spark.createDataFrame([], SUMS)
    return sums.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0")
