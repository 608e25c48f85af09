"""Corpora as token ids in Parquet files that allow selective reads.

One row is one document: its ids in a list column next to its id and counts.
Files hold documents in ascending id order. The ids are dictionary encoded (a
vocabulary fits a dictionary page, so an id takes about two bytes), the sorted
metadata columns are delta encoded, and small pages with a page index let a
reader fetch the tokens of a few documents, or only the metadata, without
reading the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.llm.piece_encoding import as_bytes, encoder

SCHEMA = "shard int, doc_id long, start_in_shard long, n_tokens long, ids array<int>"
METADATA = ("doc_id", "start", "n_tokens")


def layout_options(row_group_mb: int = 64, page_kb: int = 256, page_rows: int = 1000) -> dict[str, str]:
    """Parquet writer settings: format version 2 has the delta encodings; only the ids get a dictionary."""
    return {
        "compression": "zstd",
        "parquet.writer.version": "v2",
        "parquet.block.size": str(row_group_mb << 20),
        "parquet.page.size": str(page_kb << 10),
        "parquet.page.row.count.limit": str(page_rows),
        "parquet.enable.dictionary": "true",
        "parquet.enable.dictionary#doc_id": "false",
        "parquet.enable.dictionary#start_in_shard": "false",
        "parquet.enable.dictionary#n_tokens": "false",
    }


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int | None = None, **layout: int) -> None:
    """Encode every text of `docs` (doc_id, text) and write its ids to `path`.

    `definition` is the text of a tokenizers file. Each document ends with
    `end_id` if given. A null text is an empty one; rows that share a doc_id
    are kept, ordered by text; rows without one come first. Other columns are
    ignored. An empty table gives a folder without rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one vocabulary file
    end = b"" if end_id is None else as_bytes([end_id])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            encoded = [ids + end for ids in encoder(shared.value).encode(texts)]
            counts = np.array([len(ids) // 4 for ids in encoded], dtype=np.int64)
            ends = counts.cumsum()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(counts), shard, np.int32)),
                    batch.column("doc_id"),
                    pa.array(start + ends - counts),
                    pa.array(counts),
                    id_lists(b"".join(encoded), counts),
                ],
                names=["shard", "doc_id", "start_in_shard", "n_tokens", "ids"],
            )
            start += int(ends[-1]) if len(ends) else 0

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, SCHEMA).write.options(**layout_options(**layout)).parquet(path)


def id_lists(data: bytes, counts: np.ndarray) -> pa.ListArray:
    """A list column over ids that lie end to end in `data`."""
    offsets = np.concatenate([[0], counts.cumsum()]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.Array.from_buffers(pa.int32(), len(data) // 4, [None, pa.py_buffer(data)]))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows (doc_id, start, n_tokens, ids); `start` counts the ids of all documents before it.

    Select METADATA alone to leave the ids unread; filters on doc_id skip
    row groups and pages.
    """
    rows = spark.read.schema(SCHEMA).parquet(path)
    totals = rows.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = totals.selectExpr("shard", "sum(total) OVER (ORDER BY shard) - total AS shard_start")
    # One small row per written file, whatever the files hold.
    return rows.join(F.broadcast(before), "shard").select(
        "doc_id", (F.col("shard_start") + F.col("start_in_shard")).alias("start"), "n_tokens", "ids"
    )


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace the ids by ids_crc32, the CRC-32 of their little-endian unsigned 32-bit form."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            data, offsets = memoryview(lists.values.to_numpy().astype("<i4", copy=False)), lists.offsets.to_pylist()
            sums = [zlib.crc32(data[a:b]) for a, b in zip(offsets, offsets[1:], strict=False)]
            kept = [batch.column(name) for name in METADATA]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sums, pa.int64())], names=[*METADATA, "ids_crc32"])

    return tokens.select(*METADATA, "ids").mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
