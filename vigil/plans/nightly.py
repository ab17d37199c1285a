"""Detection once a night: each run reads the day's new arrivals and says which alerts are new or have grown.

What a run leaves behind are counts, not events: how many matched per rule, key and
pane (a stretch of time whose events lie in the same windows, see ``operators.windows``).
The next run adds its own counts and sums up only the windows that it touches, so
events that arrive days late still join the window they belong to.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.timefmt import utc_date
from vigil.operators.catalog import runnable_rules, with_panes
from vigil.operators.decode import decode_events
from vigil.operators.rule_index import match_rules, rule_rows
from vigil.operators.rules import FeedRule
from vigil.operators.windows import window_starts
from vigil.sources.snapshots import read_log, write_version
from vigil.sources.sinks import join_path
from vigil.sources.tables import read_detection_rules, read_log_feed
from vigil.workspace import run_dir

PANE_COUNTS = "run_date date, name string, version int, key string, pane long, day date, n long"
UPDATES = ("run_date date, name string, key string, window_start timestamp, window_end timestamp, change string, "
           "event_count long, added_events long")


def nightly_update(arrivals: DataFrame, rules: list[FeedRule], store: str, run_date: date) -> DataFrame:
    """Alerts that ``arrivals``, the feed rows of ``run_date``, have raised or enlarged.

    ``store`` is a folder that all runs share. A repeated run finds its counts there and adds nothing. Counts belong
    to a version of a rule, so a new version starts from nothing.
    """
    spark = arrivals.sparkSession
    catalog = rule_rows(spark, rules)
    names = catalog.select("rule_id", "name", "version")
    counts = (with_panes(match_rules(decode_events(arrivals), rules, ["event_time"]), rules)
              .groupBy("rule_id", "key", "pane").agg(F.count(F.lit(1)).alias("n")).join(names, "rule_id")
              .select(F.lit(run_date).alias("run_date"), "name", "version", "key", "pane",
                      utc_date(F.timestamp_micros("pane")).alias("day"), "n"))
    # Sorted by day, so that later runs skip the days they do not need.
    write_version(counts.repartitionByRange("day", "pane").sortWithinPartitions("day"), store, run_date.toordinal())

    stored = read_log(spark, store, PANE_COUNTS).where(F.col("run_date") <= F.lit(run_date))
    known = catalog.select("name", F.col("version").alias("_version"), "size_us", "slide_us", "threshold")
    starts = F.explode(window_starts(F.col("pane"), F.col("size_us"), F.col("slide_us"))).alias("start_us")

    def windows(panes: DataFrame) -> DataFrame:
        return panes.join(known, "name").where(F.col("version").eqNullSafe(F.col("_version"))).select("*", starts)

    last = F.col("start_us") + F.col("size_us") - 1
    spanned = F.sequence(utc_date(F.timestamp_micros("start_us")), utc_date(F.timestamp_micros(last)), F.expr("INTERVAL 1 DAY"))
    is_new = F.col("run_date") == F.lit(run_date)
    # The days that touched windows span: a few, and a few more for late events.
    days = [r[0] for r in windows(stored.where(is_new)).select(F.explode(spanned)).distinct().collect()]
    totals = (windows(stored.where(F.col("day").isin(days))).groupBy("name", "key", "start_us", "size_us", "threshold")
              .agg(F.sum("n").alias("event_count"), F.sum(F.when(is_new, F.col("n")).otherwise(0)).alias("added_events"))
              .where((F.col("added_events") > 0) & (F.col("event_count") > F.col("threshold"))))
    before = F.col("event_count") - F.col("added_events")
    return totals.select(
        F.lit(run_date).alias("run_date"), "name", "key", F.timestamp_micros("start_us").alias("window_start"),
        F.timestamp_micros(F.col("start_us") + F.col("size_us")).alias("window_end"),
        F.when(before > F.col("threshold"), "grown").otherwise("new").alias("change"), "event_count", "added_events")


def nightly_alert_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The updates of one run for each day on which feed rows arrived, in order."""
    feed, rules = read_log_feed(spark, tables_dir), runnable_rules(read_detection_rules(spark, tables_dir))
    run = run_dir(spark, "nightly_alert_updates")
    store, updates = join_path(run, "pane-counts"), join_path(run, "updates")
    days = sorted(r[0] for r in feed.select(utc_date(F.col("broker_time"))).distinct().collect() if r[0])
    for day in days:
        start = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
        arrivals = feed.where((F.col("broker_time") >= F.lit(start)) & (F.col("broker_time") < F.lit(start + timedelta(days=1))))
        write_version(nightly_update(arrivals, rules, store, day), updates, day.toordinal())
    return read_log(spark, updates, UPDATES)
