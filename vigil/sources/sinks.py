"""Batch sinks: Parquet tables and folders of JSON alert messages."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from vigil.functions.alerttext import ALERT_FIELDS, alert_json


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a Parquet table at ``path`` (which must not exist yet)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def alert_messages(alerts: DataFrame) -> DataFrame:
    """One ``value`` row per alert: its five public fields as pretty JSON."""
    return alerts.select(alert_json(ALERT_FIELDS).alias("value"))


def write_alert_messages(alerts: DataFrame, path: str) -> str:
    """Write one pretty JSON message per alert into a text folder.

    Each message spans several lines, so messages are stored one per row of
    a Parquet file rather than as newline-delimited text.
    """
    alert_messages(alerts).write.mode("errorifexists").parquet(path)
    return path


def join_path(*parts: str) -> str:
    return posixpath.join(*parts)
