"""The older JSON lake: one file per batch, in one of three layouts.

A file whose first non-blank character is '[' holds an array of records (on
one line or spread over many); any other file holds one record per non-blank
line. Files are read whole (one row per file, `body` holding the text), which
suits the small batch files of this lake; records are then parsed in parallel
with built-in JSON functions and a declared schema.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailmark.functions.expressions import date_text, utc_date
from trailmark.schemas import RAW_AS_TEXT, RAW_COLUMNS

LINES = "lines"
ARRAY_ONE_LINE = "array_one_line"
ARRAY_MULTI_LINE = "array_multi_line"

_END = "__end"


def read_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON lake files under a path or glob as (object_key, written_at, body)."""
    files = spark.read.option("wholetext", "true").text(path)
    return files.select(
        F.col("_metadata.file_path").alias("object_key"),
        F.col("_metadata.file_modification_time").alias("written_at"),
        F.col("value").alias("body"),
    )


def _file_system(root: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and its path there, for use in tasks."""
    if root.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + root.removeprefix("file:").strip("/")
    system, path = fs.FileSystem.from_uri(root)
    return system, path.rstrip("/")


def read_lake_folder(spark: SparkSession, root: str) -> DataFrame:
    """(object_key, content) of every file at year=*/*/*/*.json below `root`, as bytes; other files are left out."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    below = system.makeQualified(path).toString().rstrip("/") + "/"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json").load(root)
    key = F.when(F.startswith("path", F.lit(below)), F.substring("path", len(below) + 1, 1 << 20))
    filled = files.select(key.alias("object_key"), "content").where(F.col("object_key").rlike(r"^year=[^/]*/[^/]+/[^/]+/[^/]+\.json$"))

    # Spark's readers pass over files without a byte, so the folders, one for each day, are searched for those.
    def empty_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base = _file_system(root)
        for batch in batches:
            for folder in batch.column("folder").to_pylist():
                found = storage.get_file_info(fs.FileSelector(f"{base}/{folder}"))
                keys = [f"{folder}/{x.base_name}" for x in found if x.type == fs.FileType.File and x.size == 0 and x.extension == "json"]
                yield pa.RecordBatch.from_pydict({"object_key": pa.array(keys, pa.string()), "content": pa.array([b""] * len(keys), pa.binary())})

    days = system.globStatus(spark._jvm.org.apache.hadoop.fs.Path(path, "year=*/*/*"))
    folders = [(day.getPath().toString().removeprefix(below),) for day in days if day.isDirectory()]
    listed = spark.createDataFrame(folders, "folder string").mapInArrow(empty_files, "object_key string, content binary")
    return filled.unionByName(listed)


def store_files(files: DataFrame, root: str) -> int:
    """Write each row of `files` (object_key, content) to the file object_key below `root`; returns how many.

    The tasks write the files themselves, so `root` has to be a folder that all
    executors reach. A task that runs again writes the same files again.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base = _file_system(root)
        for batch in batches:
            for key, content in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                storage.create_dir(f"{base}/{key}".rsplit("/", 1)[0], recursive=True)
                with storage.open_output_stream(f"{base}/{key}") as out:
                    out.write(content)
            yield pa.RecordBatch.from_pydict({"files": pa.array([batch.num_rows], pa.int64())})

    written = files.select("object_key", "content").mapInArrow(run, "files long")
    return written.agg(F.coalesce(F.sum("files"), F.lit(0))).first()[0]


def is_array_body(body: Column) -> Column:
    """True when the first non-blank character of the text is '['."""
    return F.regexp_extract(body, r"^\s*(\S)", 1) == F.lit("[")


def body_layout(body: Column | str = "body") -> Column:
    """lines, array_one_line (no line break but at the very end) or array_multi_line."""
    body = F.col(body) if isinstance(body, str) else body
    without_final_break = F.regexp_replace(body, r"[\r\n]+$", "")
    return (
        F.when(~is_array_body(body), F.lit(LINES))
        .when(~without_final_break.contains("\n"), F.lit(ARRAY_ONE_LINE))
        .otherwise(F.lit(ARRAY_MULTI_LINE))
    )


def _only_value(text: Column, value_type: T.DataType) -> Column:
    """The JSON value that makes up a whole text; NULL if the text is anything else.

    A parser stops after the first value it finds. So the text is read as an
    element of an array, followed by a mark that holds the text's own hash: only
    if the array has these two elements, nothing stands beside the value. Records
    are structs or maps of strings, and the value is one or an array of them.
    """
    of_records = isinstance(value_type, T.ArrayType)
    record = value_type.elementType if of_records else value_type
    if isinstance(record, T.StructType):
        record = T.StructType([*record.fields, T.StructField(_END, T.StringType())])
    digest = F.hex(F.xxhash64(text))
    mark = F.concat(F.lit(f'{{"{_END}":"'), digest, F.lit('"}'))
    closing = F.concat(F.lit(",["), mark, F.lit("]]")) if of_records else F.concat(F.lit(","), mark, F.lit("]"))
    values = F.from_json(
        F.concat(F.lit("["), text, closing), T.ArrayType(T.ArrayType(record) if of_records else record), {"allowSingleQuotes": "false"}
    )

    def checked(found: Column) -> Column:
        last = F.get(F.get(found, F.lit(1)), F.lit(0)) if of_records else F.get(found, F.lit(1))
        return F.when((F.size(found) == 2) & (last[_END] == digest), found[0])

    return F.transform(F.array(values), checked)[0]


def _lines(body: Column) -> Column:
    return F.filter(F.split(body, r"\r?\n"), lambda line: line.rlike(r"\S"))


def file_records(body: Column, record_type: T.DataType) -> Column:
    """All records of a file's text as one array; NULL if any part of it is not a JSON record."""
    array = _only_value(body, T.ArrayType(record_type))
    lines = F.transform(_lines(body), lambda line: _only_value(line, record_type))
    return F.transform(
        F.array(F.when(is_array_body(body), array).otherwise(lines)),
        lambda records: F.when(~F.exists(records, lambda record: record.isNull()), records),
    )[0]


def checked_records(body: Column, record_type: T.DataType) -> Column:
    """file_records, but a text that holds anything else than JSON records fails the job."""
    return F.transform(
        F.array(file_records(body, record_type)),
        lambda records: F.when(records.isNotNull() | body.isNull(), records).otherwise(
            F.raise_error(F.concat(F.lit("not a single JSON value for each record: "), F.substring(body, 1, 200)))
        ),
    )[0]


@F.pandas_udf(T.ArrayType(T.StringType()))
def _element_texts(bodies: pd.Series) -> pd.Series:
    """The text of each record in an array. Built-in functions return it written anew, which alters numbers such as 1.10."""
    decoder, before_record = json.JSONDecoder(strict=False), re.compile(r"[\s,\[]*(?={)")

    def split(body: str | None) -> list[str] | None:
        if body is None:
            return None
        texts, end = [], 0
        while start := before_record.match(body, end):
            _, end = decoder.raw_decode(body, start.end())
            texts.append(body[start.end() : end])
        return texts

    return bodies.map(split)


def record_texts(body: Column) -> Column:
    """The text of each record of a valid file as it stands there, in the order of file_records."""
    return F.when(is_array_body(body), _element_texts(F.when(is_array_body(body), body))).otherwise(_lines(body))


def body_of_records(texts: Column, body: Column) -> Column:
    """The text of a file in the layout of `body` that holds the records `texts`."""
    layout = body_layout(body)
    return (
        F.when(layout == F.lit(LINES), F.concat(F.array_join(texts, "\n"), F.lit("\n")))
        .when(layout == F.lit(ARRAY_ONE_LINE), F.concat(F.lit("["), F.array_join(texts, ", "), F.lit("]")))
        .otherwise(F.concat(F.lit("[\n"), F.array_join(texts, ",\n"), F.lit("\n]")))
    )


def drop_records(drops: DataFrame, record_type: T.DataType, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per JSON record of every file, parsed as `record_type` into column `record`.

    Arrays are parsed whole; line files are split into non-blank lines. A file
    that holds anything but JSON records fails the job. Copies stay separate rows.
    """
    return drops.select(*carry, F.explode(checked_records(F.col("body"), record_type)).alias("record"))


def text_to_double(c: Column, strict: bool = True) -> Column:
    """The number in a text; other text fails the job, or gives NULL if not strict."""
    # A quoted number arrives as its text; a bare NaN token arrives quoted.
    number = F.regexp_replace(c, r'^"|"$', "")
    return number.cast("double") if strict else number.try_cast("double")


def raw_rows_from_drops(drops: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The seven raw columns of every record: missing keys and nulls give NULL,
    extra keys are ignored, numbers in text fields become their text and quoted
    durations are read as numbers."""
    records = drop_records(drops, RAW_AS_TEXT, carry)
    return records.select(
        *[F.col(f"record.{name}").alias(name) for name in RAW_COLUMNS[:-1]],
        text_to_double(F.col("record.duration_seconds")).alias("duration_seconds"),
        *carry,
    )


def lake_rows_from_drops(drops: DataFrame) -> DataFrame:
    """Raw rows with the Parquet lake's batch columns: dt from written_at (UTC) and object_key."""
    rows = raw_rows_from_drops(drops, carry=("object_key", "written_at"))
    return rows.select(*RAW_COLUMNS, date_text(utc_date("written_at")).alias("dt"), "object_key")


def record_key_names(drops: DataFrame) -> DataFrame:
    """(object_key, keys) for every record: the names of its top-level keys."""
    records = drop_records(drops, T.MapType(T.StringType(), T.StringType()), carry=("object_key",))
    return records.select("object_key", F.array_distinct(F.map_keys("record")).alias("keys"))


def record_count(body: Column | str = "body") -> Column:
    """Records in a file: array elements, or non-blank lines."""
    body = F.col(body) if isinstance(body, str) else body
    return F.when(is_array_body(body), F.json_array_length(body)).otherwise(F.size(_lines(body))).cast("bigint")
