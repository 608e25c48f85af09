"""Saving models as catalog tables and views.

A table is published by writing its rows to a new, versioned folder and then
pointing the catalog entry at that folder. Readers therefore see either the
old version or the complete new one, a crash part-way leaves the previous
version in place, and a table can be rebuilt from a plan that reads it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from trailmark.plans.models import DAILY_ENGAGEMENT_SQL, MART_ORDER_SQL
from trailmark.schemas import DIM_PAGES_TABLE, INTERACTIONS_TABLE, MART_VIEW


def _version_name() -> str:
    return f"v{int(time.time() * 1000):d}-{uuid.uuid4().hex[:8]}"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def publish_table(df: DataFrame, name: str, location_root: str) -> DataFrame:
    """Replace catalog table `name` with the rows of `df` and return the table."""
    publish_version(df, name, location_root)
    return df.sparkSession.table(name)


def publish_version(df: DataFrame, name: str, location_root: str) -> str:
    """As publish_table, but returns the new version's folder."""
    path = f"{location_root.rstrip('/')}/{name}/{_version_name()}"
    df.write.mode("errorifexists").option("compression", "snappy").parquet(path)
    point_table(df.sparkSession, name, path)
    return path


class RollingTable:
    """A table published again and again by one running job, which removes its own old versions.

    The version before the current one stays, for readers that have begun on it.
    """

    def __init__(self, name: str, location_root: str):
        self.name = name
        self.location_root = location_root
        self.versions: list[str] = []

    def publish(self, df: DataFrame) -> None:
        spark = df.sparkSession
        self.versions.append(publish_version(df, self.name, self.location_root))
        while len(self.versions) > 2:
            old = spark._jvm.org.apache.hadoop.fs.Path(self.versions.pop(0))
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)


def point_table(spark: SparkSession, name: str, path: str) -> None:
    """Make catalog table `name` read the Parquet folder at `path`."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{path}'")
    else:
        spark.catalog.createTable(name, path=path, source="parquet")
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def create_mart_view(
    spark: SparkSession,
    name: str = MART_VIEW,
    interactions: str = INTERACTIONS_TABLE,
    pages: str = DIM_PAGES_TABLE,
) -> DataFrame:
    """(Re)create the daily engagement view over the saved interaction and page tables."""
    body = DAILY_ENGAGEMENT_SQL.format(interactions=_quote(interactions), pages=_quote(pages)) + MART_ORDER_SQL
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS {body}")
    return spark.table(name)
