"""Stream sources and idempotent sinks."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F

from headway.schemas import MESSAGE_SCHEMA

PRODUCTION_TRIGGER = "30 seconds"


@dataclass(frozen=True)
class KafkaTopic:
    """A topic to read from or to write to, in the place of a folder.

    Needs the ``spark-sql-kafka`` package.  ``starting`` (``earliest`` or
    ``latest``) counts when a query has no checkpoint yet.  ``options`` go to
    Kafka's client or to Spark's connector as they are.
    """

    servers: str
    topic: str
    starting: str = "earliest"
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, cores: int) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "subscribe": self.topic, "startingOffsets": self.starting,
                "failOnDataLoss": "true", "minPartitions": str(cores), **self.options}

    def writer_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "topic": self.topic, **self.options}


def read_topic_stream(spark: SparkSession, source: str | KafkaTopic, max_files: int | None = None) -> DataFrame:
    """Messages as a stream of rows shaped like MESSAGE_SCHEMA, from a Kafka
    topic or from a landing folder of Parquet message files."""
    if isinstance(source, KafkaTopic):
        options = source.reader_options(spark.sparkContext.defaultParallelism)
        return spark.readStream.format("kafka").options(**options).load().select(
            F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
            F.col("timestamp").alias("append_ts"), "topic",
            F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("msg_value"))
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source)


def write_messages(messages: DataFrame, target: str | KafkaTopic, batch: int | str | None = None) -> None:
    """Publish ``msg_key`` (if there is one) and ``msg_value`` to a Kafka topic,
    or all columns to a message folder.

    In a folder, a batch that is written again replaces its own messages; Kafka
    then gets them twice, which readers tell by the key.  Without ``batch`` they
    are appended.
    """
    if isinstance(target, KafkaTopic):
        key = F.col("msg_key") if "msg_key" in messages.columns else F.lit(None)
        (messages.select(key.cast("string").alias("key"), F.col("msg_value").alias("value"))
         .write.format("kafka").options(**target.writer_options()).save())
    elif batch is None:
        messages.write.mode("append").parquet(target)
    else:
        messages.write.mode("overwrite").parquet(f"{target}/batch={batch}")


def table_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """A landed message table of a folder, followed as a stream, be it one
    file or a folder of part files."""
    # A pattern that matches just the table: a stream accepts a single file only by pattern.
    return read_topic_stream(spark, f"{folder}/{table}.parque[t]", max_files=max_files)


def trigger_args(once: bool) -> dict:
    """Drain what is available and stop, or run every 30 seconds."""
    return {"availableNow": True} if once else {"processingTime": PRODUCTION_TRIGGER}


def message_stream(spark: SparkSession, folder: str, source: str | KafkaTopic | None = None,
                   max_files: int | None = None) -> DataFrame:
    """The raw topic as a stream: a Kafka topic or a landing folder of message
    files when ``source`` is given, else the landed table of ``folder``."""
    if source is None:
        return table_stream(spark, folder, "vehicle_messages", max_files=max_files)
    return read_topic_stream(spark, source, max_files=max_files)
