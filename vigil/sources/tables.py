"""Declared schemas of the input tables and readers for them.

Every reader takes the folder that holds ``<table>.parquet`` and applies a
declared schema, so no job depends on schema inference and column pruning
and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_FEED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("broker_time", T.TimestampType()),
])

AUTH_EVENTS_SCHEMA = T.StructType([
    T.StructField("auth_id", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("host", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("src_ip", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("failure_reason", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

CONN_EVENTS_SCHEMA = T.StructType([
    T.StructField("flow_id", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("sensor", T.StringType()),
    T.StructField("src_ip", T.StringType()),
    T.StructField("src_port", T.IntegerType()),
    T.StructField("dst_ip", T.StringType()),
    T.StructField("dst_port", T.IntegerType()),
    T.StructField("proto", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("bytes_out", T.LongType()),
    T.StructField("bytes_in", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])

DETECTION_RULES_SCHEMA = T.StructType([
    T.StructField("rule_name", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("enabled", T.BooleanType()),
    T.StructField("topic", T.StringType()),
    T.StructField("filter_field", T.StringType()),
    T.StructField("filter_values", T.ArrayType(T.StringType())),
    T.StructField("key_field", T.StringType()),
    T.StructField("window_s", T.LongType()),
    T.StructField("slide_s", T.LongType()),
    T.StructField("threshold", T.IntegerType()),
    T.StructField("suppress", T.BooleanType()),
    T.StructField("short_desc", T.StringType()),
    T.StructField("description", T.StringType()),
])

ALERT_TRIAGE_SCHEMA = T.StructType([
    T.StructField("triage_id", T.LongType()),
    T.StructField("rule_name", T.StringType()),
    T.StructField("group_key", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("verdict", T.StringType()),
    T.StructField("analyst", T.StringType()),
    T.StructField("triaged_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])

ACCOUNT_LOGINS_SCHEMA = T.StructType([
    T.StructField("login_id", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("src_ip", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("outcome", T.StringType()),
])

# The shared product-events table: ts is a wall-clock TIMESTAMP_NTZ meant as UTC.
EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

SCHEMAS = {
    "log_feed": LOG_FEED_SCHEMA,
    "auth_events": AUTH_EVENTS_SCHEMA,
    "conn_events": CONN_EVENTS_SCHEMA,
    "detection_rules": DETECTION_RULES_SCHEMA,
    "alert_triage": ALERT_TRIAGE_SCHEMA,
    "account_logins": ACCOUNT_LOGINS_SCHEMA,
    "events": EVENTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_log_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_feed")


def read_auth_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "auth_events")


def read_conn_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "conn_events")


def read_detection_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "detection_rules")


def read_alert_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "alert_triage")


def read_account_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "account_logins")


def read_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "events")
