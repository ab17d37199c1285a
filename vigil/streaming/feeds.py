"""Streaming sources: the log topic and tables as they load.

In production the feed is a Kafka topic read from the latest offsets; the
message value is kept and its key and metadata become ordinary columns so
that the rest of the pipeline sees the same shape as the landed table.
For replays and tests the same shape is read from a folder of Parquet
files, one micro-batch per file in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vigil.sources.tables import LOG_FEED_SCHEMA


def kafka_options(bootstrap_servers: str, topics: str, starting_offsets: str = "latest",
                  group_id: str | None = None, fail_on_data_loss: bool = True,
                  messages_per_trigger: int = 50_000_000) -> dict[str, str]:
    """Options for Spark's Kafka source (broker, topics and starting point are parameters).

    A stream fails when offsets it has not read are gone, unless ``fail_on_data_loss`` is false. After a stop,
    it works off its backlog in micro-batches of at most ``messages_per_trigger``.
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topics,
            "maxOffsetsPerTrigger": str(messages_per_trigger),
            "startingOffsets": starting_offsets, "failOnDataLoss": str(fail_on_data_loss).lower()}
    if group_id:
        opts["kafka.group.id"] = group_id
    return opts


def kafka_sink_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    """Options for Spark's Kafka sink: where alert messages go."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}


def kafka_feed(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """The log topic as a stream in the landed-feed shape (needs the Kafka connector on the classpath)."""
    raw = spark.readStream.format("kafka").options(**options).load()
    return raw.select(
        F.col("topic"), F.col("partition").alias("kafka_partition"), F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("broker_time"),
    )


def file_stream(spark: SparkSession, path: str, schema: StructType = LOG_FEED_SCHEMA,
                files_per_trigger: int = 1) -> DataFrame:
    """A folder of Parquet files as a stream, oldest file first, ``files_per_trigger`` per micro-batch."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("recursiveFileLookup", "true")
            .parquet(path))
