"""Read the landed and static tables of one network from a folder.

Each table is a Parquet dataset named ``<folder>/<name>.parquet``.  Reads
are lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("vehicle_messages", "catalog_messages", "stop_times", "stops", "routes",
               "trips", "calendar", "calendar_dates", "agency", "feed_snapshots")


# Message tables whose rows cost the most per row to process (JSON parsing).
SPREAD_TABLES = ("vehicle_messages", "catalog_messages")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster's cores when the scan yields
    fewer splits than cores (a few large row groups).  Large inputs already
    arrive in many splits and are returned unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    return spread(df) if name in SPREAD_TABLES else df


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
