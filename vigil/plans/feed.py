"""Shared building blocks of the jobs that read the landed log feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.jsontext import field, text_of
from vigil.operators.decode import decode, events_of
from vigil.sources.sinks import join_path, read_table, write_table
from vigil.sources.tables import read_log_feed
from vigil.workspace import run_dir


def decoded_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log_feed row with ``payload``, ``reason`` and ``event_time``."""
    return decode(read_log_feed(spark, tables_dir))


def with_uuid(events: DataFrame) -> DataFrame:
    """Add the text of the event's ``uuid`` field (NULL when absent)."""
    return events.withColumn("uuid", text_of(field("payload", "uuid")))


def feed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded feed events (repeats kept) with ``payload``, ``event_time`` and ``uuid``."""
    return with_uuid(events_of(decoded_feed(spark, tables_dir)))


def stored_matches(matched: DataFrame) -> DataFrame:
    """The events that rules match, written once: later steps read them instead of decoding the feed again."""
    path = join_path(run_dir(matched.sparkSession, "matched-events"), "rows")
    return read_table(matched.sparkSession, write_table(matched, path), matched.schema)


def field_texts(events: DataFrame, **names: str) -> DataFrame:
    """Add text columns: ``alias=field_name``."""
    return events.select("*", *[text_of(field("payload", n)).alias(a) for a, n in names.items()])


def feed_order():
    """Arrival order of feed rows."""
    return [F.col("broker_time"), F.col("topic"), F.col("kafka_partition"), F.col("msg_offset")]
