"""Distinct-count detections on typed tables: password spraying and port scans.

A spraying source fails logins against many different accounts; a scanning
source probes many ports of one target. Both count distinct values per
source and window. The approximate variants use HyperLogLog++
(``approx_count_distinct``), whose sketches merge inside each task before
the shuffle, so a source that sends a third of all rows still costs one
small sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.windows import WindowSpec, window_bounds, with_window
from vigil.sources.tables import read_auth_events, read_conn_events

SPRAY_WINDOW = WindowSpec(600)
SPRAY_MIN_USERS = 5
SCAN_WINDOW = WindowSpec(60)
SCAN_MIN_PORTS = 20
# Relative standard deviation of the distinct-count sketches.
SKETCH_RSD = 0.01


def _failed_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    auth = read_auth_events(spark, tables_dir)
    return auth.where((F.col("outcome") == F.lit("failure")) & F.col("event_time").isNotNull()
                      & F.col("src_ip").isNotNull() & F.col("user_name").isNotNull())


def spray_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources failing logins against more than five distinct accounts in ten minutes (exact)."""
    rows = with_window(_failed_logins(spark, tables_dir).select("src_ip", "user_name", "event_time"),
                       "event_time", SPRAY_WINDOW)
    per_user = rows.groupBy("src_ip", "window", "user_name").agg(F.count(F.lit(1)).alias("n"))
    per_src = per_user.groupBy("src_ip", "window").agg(
        F.count(F.lit(1)).alias("distinct_users"), F.sum("n").alias("attempts"),
        F.sort_array(F.collect_list("user_name")).alias("users"))
    return per_src.where(F.col("distinct_users") > SPRAY_MIN_USERS).select(
        "src_ip", *window_bounds(SPRAY_WINDOW), "distinct_users", "attempts", "users")


def approx_spray_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Password spraying with approximate distinct account counts per source and ten minutes."""
    rows = with_window(_failed_logins(spark, tables_dir).select("src_ip", "user_name", "event_time"),
                       "event_time", SPRAY_WINDOW)
    per_src = rows.groupBy("src_ip", "window").agg(
        F.approx_count_distinct("user_name", SKETCH_RSD).alias("distinct_users_est"),
        F.count(F.lit(1)).alias("attempts"))
    return per_src.where(F.col("distinct_users_est") > SPRAY_MIN_USERS).select(
        "src_ip", *window_bounds(SPRAY_WINDOW), F.col("distinct_users_est").cast("long"), "attempts")


def approx_scan_distinct_ports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Port scans: approximate distinct destination ports per source, target and minute."""
    conn = read_conn_events(spark, tables_dir).where(
        F.col("action").isin("deny", "drop") & F.col("dst_port").isNotNull())
    rows = with_window(conn.select("src_ip", "dst_ip", "dst_port", "event_time"), "event_time", SCAN_WINDOW)
    per_pair = rows.groupBy("src_ip", "dst_ip", "window").agg(
        F.approx_count_distinct("dst_port", SKETCH_RSD).alias("ports_est"), F.count(F.lit(1)).alias("flows"))
    return per_pair.where(F.col("ports_est") > SCAN_MIN_PORTS).select(
        "src_ip", "dst_ip", F.col("window.start").alias("window_start"),
        F.col("ports_est").cast("long"), "flows")
