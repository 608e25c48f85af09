"""The date-partitioned Parquet lake: landing batches, reading, compaction.

Rows land under dt=<UTC arrival date> as Snappy Parquet, appended, with raw
values unchanged (NULL stays NULL). Reads of a lake always go through the
declared schema so that dt stays text and no inference runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailmark.functions.expressions import date_text, utc_date
from trailmark.schemas import RAW, RAW_COLUMNS

LAKE_SCHEMA = T.StructType([*RAW.fields, T.StructField("dt", T.StringType(), True)])

# Smallest file a compacted partition is rewritten into (one file when the
# partition is smaller).
COMPACT_TARGET_BYTES = 64 * 1024 * 1024


class EmptyBatch(ValueError):
    """Raised when a batch with no rows is offered for landing."""


def arrival_date(received_at: Column) -> Column:
    """The lake partition value of an arrival instant: its UTC date as YYYY-MM-DD."""
    return date_text(utc_date(received_at))


def conform(rows: DataFrame) -> DataFrame:
    """The seven raw columns with their declared types, and dt if there is one.

    Native values become text as the text clients write it: whole numbers as
    digits, instants as ISO-8601 with microseconds and offset. A column that
    the batch lacks is NULL, so every stored file has one schema.
    """
    types = dict(rows.dtypes)

    def column(field: T.StructField) -> Column:
        if field.name not in types:
            return F.lit(None).cast(field.dataType)
        if types[field.name] in ("timestamp", "timestamp_ntz") and field.dataType == T.StringType():
            micros = F.unix_micros(F.col(field.name).cast("timestamp"))
            seconds = F.call_function("div", micros - F.pmod(micros, F.lit(1_000_000)), F.lit(1_000_000))
            whole = F.timestamp_seconds(seconds)
            utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), whole.cast("timestamp_ntz"))
            fraction = F.lpad(F.pmod(micros, F.lit(1_000_000)).cast("string"), 6, "0")
            return F.concat(F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss"), F.lit("."), fraction, F.lit("+00:00"))
        return F.col(field.name).cast(field.dataType)

    return rows.select(*(column(field).alias(field.name) for field in RAW.fields), *(["dt"] if "dt" in types else []))


def land(rows: DataFrame, lake_root: str, arrival: Column | None = None) -> None:
    """Append rows under dt=<arrival date> as Snappy Parquet.

    `arrival` gives each row's partition value; by default the rows' own dt
    column is used, or today's UTC date when there is none. Values are stored
    with the declared types, whatever types the client sent. The rebalance
    hint lets adaptive execution size the written files per date and split a
    date holding a large share of the rows.
    """
    if arrival is None:
        arrival = F.col("dt") if "dt" in rows.columns else date_text(F.current_date())
    out = conform(rows.withColumn("dt", arrival)).hint("rebalance", "dt")
    out.write.mode("append").option("compression", "snappy").partitionBy("dt").parquet(lake_root)


def land_batch(batch: DataFrame, lake_root: str, arrival: Column | None = None) -> None:
    """Land one delivered batch; an empty batch is refused and writes nothing."""
    if batch.isEmpty():
        raise EmptyBatch("refusing to land a batch with no rows")
    land(batch, lake_root, arrival)


def read_lake(spark: SparkSession, lake_root: str, dt_from: str | None = None, dt_to: str | None = None) -> DataFrame:
    """Read a landed lake (seven raw columns and dt); a dt range prunes partitions."""
    df = spark.read.schema(LAKE_SCHEMA).option("basePath", lake_root).parquet(lake_root)
    if dt_from is not None:
        df = df.where(F.col("dt") >= F.lit(dt_from))
    if dt_to is not None:
        df = df.where(F.col("dt") <= F.lit(dt_to))
    return df


def date_bytes(lake: DataFrame) -> DataFrame:
    """(dt, bytes, files, smallest): stored bytes of each date, its files and the smallest one's bytes, from the files' metadata."""
    files = lake.select("dt", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")).distinct()
    return files.groupBy("dt").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("files"), F.min("size").alias("smallest"))


def _rewrite(lake: DataFrame, sizes: DataFrame, new_root: str, file_bytes: float) -> None:
    """Write the dates in `sizes` to `new_root`, in place of what it has of them."""
    files = sizes.select("dt", F.greatest(F.lit(1), F.floor(F.col("bytes") / F.lit(file_bytes))).cast("int").alias("files"))
    placed = lake.join(files, "dt").withColumn("file_no", F.pmod(F.xxhash64(*RAW_COLUMNS), F.col("files")))
    out = placed.repartition("dt", "file_no").select(*RAW_COLUMNS, "dt")
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "snappy").partitionBy("dt").parquet(new_root)


def compact(spark: SparkSession, lake_root: str, new_root: str, table: str, target_bytes: int = COMPACT_TARGET_BYTES) -> DataFrame:
    """Rewrite every dt partition of a lake into files of at least target_bytes.

    Rows take fewer bytes in large files than in small ones, so files are planned
    for twice the size. A date that still has a file below target_bytes is dealt
    out again, by the size it then has. A hash of the row picks its file, with a
    quarter of headroom for uneven hashing; equal rows share a file. The new lake is written under
    `new_root` and only then is the catalog view `table` pointed at it, so a
    reader sees the old lake or the whole new one.
    """
    lake = read_lake(spark, lake_root)
    _rewrite(lake, date_bytes(lake), f"{new_root}/lake", 2 * target_bytes)
    short = date_bytes(read_lake(spark, f"{new_root}/lake")).where((F.col("files") > 1) & (F.col("smallest") < target_bytes))
    if again := short.select("dt", "bytes").collect():  # at most one row for each date
        _rewrite(lake, spark.createDataFrame(again, "dt string, bytes long"), f"{new_root}/lake", 1.25 * target_bytes)
    return publish_lake_view(spark, table, f"{new_root}/lake")


def publish_lake_view(spark: SparkSession, name: str, lake_root: str) -> DataFrame:
    """Point catalog view `name` at a dt-partitioned lake folder; the swap is one catalog step."""
    columns = ", ".join(f"`{c}`" for c in RAW_COLUMNS)
    spark.sql(
        f"CREATE OR REPLACE VIEW `{name}` AS "
        f"SELECT {columns}, CAST(dt AS STRING) AS dt FROM parquet.`{lake_root}`"
    )
    return spark.table(name)
