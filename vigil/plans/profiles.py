"""Reports on senders, hosts and timing that keep rules trustworthy.

Clock skew and arrival delay decide how far the event-time watermark may
trail; host spelling variants and first-seen pairs show where keyed rules
are blind or noisy; per-host baselines flag bursts relative to each host's
own rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.jsontext import field, string_of, text_of
from vigil.functions.timefmt import seconds_between, try_event_time, utc_date
from vigil.operators.decode import TIMESTAMP_FIELD, events_of
from vigil.plans.feed import decoded_feed
from vigil.sources.tables import read_log_feed

# Events before this instant form the learning day of the first-seen rule.
FIRST_SEEN_LEARNING_END = "2026-03-03 00:00:00"
# Delay above which an event would miss a 10-second watermark; clock running ahead beyond a minute.
LATE_AFTER_S = 10.0
AHEAD_BEYOND_S = -60.0

_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _timed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded events whose @timestamp is readable, with ``ts`` (the readable time)."""
    events = events_of(decoded_feed(spark, tables_dir))
    ts = try_event_time(string_of(field("payload", TIMESTAMP_FIELD)))
    return events.withColumn("ts", ts).where(F.col("ts").isNotNull())


def clock_skew_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: events, late arrivals (lag above 10 s), fast clocks (lag below -60 s), lag range."""
    events = _timed_events(spark, tables_dir).select(
        text_of(field("payload", "host")).alias("host"),
        seconds_between(F.col("broker_time"), F.col("ts")).alias("lag"))
    return events.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum((F.col("lag") > LATE_AFTER_S).cast("long")).alias("late"),
        F.sum((F.col("lag") < AHEAD_BEYOND_S).cast("long")).alias("ahead"),
        F.max("lag").alias("max_lag"), F.min("lag").alias("min_lag"))


def approx_arrival_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: arrival delay range, approximate median / p99 / p99.9, share above 10 s."""
    delays = _timed_events(spark, tables_dir).select(
        "topic", seconds_between(F.col("broker_time"), F.col("ts")).alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.99, 0.999], 100_000)
    return delays.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n"), F.min("delay").alias("min_delay"), q.alias("_q"),
        F.max("delay").alias("max_delay"),
        F.avg((F.col("delay") > LATE_AFTER_S).cast("double")).alias("share_over_10s"),
    ).select("topic", "n", "min_delay", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"),
             F.col("_q")[2].alias("p999"), "max_delay", "share_over_10s")


def approx_heavy_senders(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Per day, producer keys sending at least ``share`` of that day's rows.

    Counts are exact: a grouped count is combined inside each task before the
    shuffle, so a key sending a third of the feed costs one row per task.
    """
    feed = read_log_feed(spark, tables_dir).select(utc_date(F.col("broker_time")).alias("day"), "msg_key")
    per_key = feed.groupBy("day", "msg_key").agg(F.count(F.lit(1)).alias("count_est"))
    totals = per_key.groupBy("day").agg(F.sum("count_est").alias("total"))
    return (per_key.where(F.col("msg_key").isNotNull()).join(totals, "day")
            .where(F.col("count_est") >= F.col("total") * F.lit(share))
            .select("day", "msg_key", "count_est", "total"))


def _normal_host(host):
    trimmed = F.regexp_replace(host, r"^\s+|\s+$", "")
    return F.translate(trimmed, _ASCII_UPPER, _ASCII_LOWER)


def host_variant_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host names seen in several spellings that differ only in case or surrounding white space."""
    hosts = events_of(decoded_feed(spark, tables_dir)).select(string_of(field("payload", "host")).alias("raw"))
    spellings = hosts.where(F.col("raw").isNotNull()).groupBy("raw").agg(F.count(F.lit(1)).alias("n"))
    per_normal = spellings.groupBy(_normal_host(F.col("raw")).alias("host_normal")).agg(
        F.sort_array(F.collect_list("raw")).alias("variants"),
        F.sum("n").alias("events"), F.max("n").alias("_top"))
    return per_normal.where(F.size("variants") > 1).select(
        "host_normal", "variants", "events", (F.col("_top") / F.col("events")).alias("main_share"))


def first_seen_event_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(host, event type) pairs first seen after the learning day, with their first event."""
    events = _timed_events(spark, tables_dir).select(
        "ts", text_of(field("payload", "host")).alias("host"),
        text_of(field("payload", "event_type")).alias("event_type"),
        text_of(field("payload", "uuid")).alias("uuid"))
    first = F.min(F.struct("ts", F.col("uuid").isNull().alias("_no_id"), "uuid"))
    pairs = events.where(F.col("host").isNotNull() & F.col("event_type").isNotNull()).groupBy(
        "host", "event_type").agg(first.alias("_first"), F.count(F.lit(1)).alias("events"))
    learning_end = F.to_timestamp(F.lit(FIRST_SEEN_LEARNING_END + "Z"), "yyyy-MM-dd HH:mm:ssX")
    return pairs.where(F.col("_first.ts") >= learning_end).select(
        "host", "event_type", F.col("_first.ts").alias("first_seen"), "events",
        F.col("_first.uuid").alias("first_uuid"))


def baseline_rate_alerts(spark: SparkSession, tables_dir: str, sigmas: float = 3.0,
                         min_events: int = 10) -> DataFrame:
    """Hours in which a host sends far more events than its own usual hourly rate."""
    events = _timed_events(spark, tables_dir).select(
        "ts", text_of(field("payload", "host")).alias("host")).where(F.col("host").isNotNull())
    hourly = events.groupBy("host", F.window("ts", "1 hour").start.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("events"))
    stats = hourly.groupBy("host").agg(F.avg("events").alias("mean"), F.stddev_pop("events").alias("stddev"))
    return (hourly.join(stats, "host")
            .where((F.col("events") > F.col("mean") + F.lit(sigmas) * F.col("stddev"))
                   & (F.col("events") >= min_events))
            .select("host", "hour_start", "events", "mean", "stddev"))
