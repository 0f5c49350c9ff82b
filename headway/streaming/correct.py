"""Correction of stored silver rows after catalogs changed or arrived late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from headway.operators.enrich import enrich_positions
from headway.schemas import POSITION_COLUMNS, SILVER_COLUMNS, SILVER_SCHEMA
from headway.streaming.compact import date_part
from headway.streaming.store import PartitionedTable

KEY = ["kafka_partition", "kafka_offset"]
ADDED = [name for name in SILVER_COLUMNS if name not in POSITION_COLUMNS]


def traced_silver(spark: SparkSession, output: str) -> PartitionedTable:
    """A silver table by date whose rows name the message that they come from."""
    silver = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in SILVER_SCHEMA.fields)
    return PartitionedTable(spark, f"{output}/table", f"kafka_partition int, kafka_offset long, {silver}")


def store_traced(spark: SparkSession, rows: DataFrame, output: str) -> None:
    """Put ``rows`` in the place of the whole table."""
    traced_silver(spark, output).overwrite(rows.select(*KEY, *SILVER_COLUMNS, date_part(F.col("startDate")).alias("part")))


def correct_silver(spark: SparkSession, output: str, stop_times: DataFrame, stops: DataFrame,
                   routes: DataFrame) -> DataFrame:
    """Enrich the stored rows again with the given catalogs and store what changed.

    Only dates that hold a changed row are written again, all at once.  The
    changes are listed before the table is: a run that stops in between finds
    and lists them again.  Returns the changed rows with their new values and
    the names of the columns that differ.
    """
    table = traced_silver(spark, output)
    batch = table.last_batch() + 1

    def again(rows: DataFrame) -> DataFrame:
        kept = rows.select(*KEY, *POSITION_COLUMNS, "part", F.struct(*ADDED).alias("old"))
        return enrich_positions(kept, stop_times, stops, routes)

    differs = [F.when(~F.col(name).eqNullSafe(F.col(f"old.{name}")), F.lit(name)) for name in ADDED]
    place = f"{output}/changes/batch={batch}"
    (again(table.read()).withColumn("changed_columns", F.array_compact(F.array(*differs)))
     .filter(F.size("changed_columns") > 0).select(*KEY, "changed_columns", *ADDED, "part")
     .write.mode("overwrite").parquet(place))
    changes = spark.read.parquet(place)
    parts = [row["part"] for row in changes.select("part").distinct().collect()]
    if parts:
        table.replace(again(table.read(parts)), batch)
    return changes.drop("part")
