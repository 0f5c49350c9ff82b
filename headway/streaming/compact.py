"""The silver table by service date, merged from the small files of a stream.

A stream appends a few small files with every batch, each with rows of several
dates.  This job follows such a table and merges what is new into a table in
parts by ``startDate``, so that a date can be read alone and from few files.
Only dates with new rows are written again.  Readers see the old files of a date
until the new ones are complete, and a run that was cut short resumes with the
same batch, so no row is lost or repeated.  Files that were merged are no longer
needed; the storage's own retention rule may remove them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from headway.schemas import SILVER_SCHEMA
from headway.streaming.merge import run_batches
from headway.streaming.store import PartitionedTable

ROWS_PER_FILE = 2_000_000


def date_part(date: Column) -> Column:
    """Name of a date's part.  Null and any text that is no date have their own."""
    return (F.when(date.isNull(), "none").when(date.rlike("^[0-9]{8}$"), F.concat(F.lit("d"), date))
            .otherwise(F.concat(F.lit("t"), F.md5(date))))


def silver_by_date(spark: SparkSession, output: str) -> PartitionedTable:
    return PartitionedTable(spark, f"{output}/table", SILVER_SCHEMA)


def read_dates(spark: SparkSession, output: str, dates: list[str | None]) -> DataFrame:
    """The silver rows of some service dates; no file of another date is read."""
    names = spark.createDataFrame([(date,) for date in dates], "date string").select(date_part(F.col("date"))).collect()
    return silver_by_date(spark, output).read([name for name, in names]).drop("part")


def compact_silver(spark: SparkSession, appended: str, output: str, rows_per_file: int = ROWS_PER_FILE,
                   once: bool = True, max_files: int | None = None) -> DataFrame:
    """Merge the new files of the Parquet table ``appended`` into the table by
    date in ``output``.

    A date gets at most one file per ``rows_per_file`` rows, and never more
    files than held its rows before.  Returns one row per date of the table: its rows, the
    files that held them before this run and those that hold them now.
    """
    table = silver_by_date(spark, output)
    known = table.last_batch()

    def process(batch: DataFrame, batch_id: int) -> None:
        new = batch.withColumn("part", date_part(F.col("startDate")))
        parts = [row["part"] for row in new.select("part").distinct().collect()]
        stored = _with_file(table.read(parts, before=batch_id))
        rows = stored.unionByName(new.select(*stored.columns))
        (new.select("startDate", "file").distinct().coalesce(1)
         .write.mode("overwrite").parquet(f"{output}/merged/batch={batch_id}"))
        files = rows.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("file").alias("files"))
        files = files.select("part", F.least("files", F.ceil(F.col("n") / rows_per_file)).alias("files"))
        share = F.pmod(F.xxhash64(*SILVER_SCHEMA.names), "files").alias("share")
        table.replace(rows.drop("file").join(files, "part").select(*SILVER_SCHEMA.names, "part", share), batch_id,
                      share="share")

    reader = spark.readStream.schema(SILVER_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    query = run_batches(_with_file(reader.parquet(appended)), process, output, once)
    return _report(spark, output, table, known) if once else query


def _with_file(rows: DataFrame) -> DataFrame:
    return rows.withColumn("file", F.input_file_name())


def _report(spark: SparkSession, output: str, table: PartitionedTable, known: int) -> DataFrame:
    """Files by date before and after the batches later than ``known``."""
    merged = spark.read.schema("startDate string, file string, batch long").parquet(f"{output}/merged")
    before = (merged.filter(F.col("batch") > known).select("startDate", "file")
              .unionByName(_with_file(table.read(before=known + 1)).select("startDate", "file"))
              .groupBy("startDate").agg(F.countDistinct("file").alias("files_before")))
    after = _with_file(table.read()).groupBy("startDate").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("file").alias("files_after"))
    return after.alias("a").join(before.alias("b"), F.col("a.startDate").eqNullSafe(F.col("b.startDate"))).select(
        "a.startDate", "n_rows", "files_before", "files_after")
