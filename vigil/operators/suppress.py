"""Fewer, larger alerts: merging the fired windows of a rule.

Sliding windows overlap, so one burst fires many windows. Two ways to fold
them:

* **bucketed suppression** puts every fired window into the epoch-aligned
  bucket twice the window size that holds its last instant, and keeps each
  event id once per bucket (a burst straddling two buckets gives two alerts);
* **chaining** joins windows that overlap or touch into one incident
  spanning the whole burst, however long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.alerttext import search_query
from vigil.operators.windows import WindowSpec


def bucket_of_last_instant(window_end: Column, bucket_s: int) -> Column:
    """Start of the epoch-aligned bucket holding ``window_end`` minus one microsecond."""
    last = F.unix_micros(window_end) - F.lit(1)
    width = F.lit(bucket_s * 1_000_000)
    return F.timestamp_micros(last - F.pmod(last, width))


def suppress_fired(evidence: DataFrame, spec: WindowSpec, name: str, keyed: bool) -> DataFrame:
    """Merge fired windows into buckets of twice the window size.

    ``evidence`` has one row per (fired window, event occurrence):
    ``[key,] window_start, window_end, event_time, uuid``. Returns
    ``[key,] bucket_start, bucket_end, window_count, uuid_count, uuids, name, esQuery``
    with each id once, ordered by its earliest event time, then id (NULL first).
    """
    bucket_s = 2 * spec.size_s
    keys = ["key"] if keyed else []
    tagged = evidence.withColumn("bucket_start", bucket_of_last_instant(F.col("window_end"), bucket_s))
    windows = tagged.groupBy(*keys, "bucket_start").agg(F.countDistinct("window_start").alias("window_count"))
    per_id = tagged.groupBy(*keys, "bucket_start", "uuid").agg(F.min("event_time").alias("first_time"))
    ids = per_id.groupBy(*keys, "bucket_start").agg(
        F.sort_array(F.collect_list(F.struct("first_time", "uuid"))).alias("_ids"))
    merged = windows.join(ids, [*keys, "bucket_start"])
    return merged.select(
        *keys, "bucket_start",
        F.timestamp_micros(F.unix_micros("bucket_start") + F.lit(bucket_s * 1_000_000)).alias("bucket_end"),
        "window_count",
        F.size("_ids").cast("long").alias("uuid_count"),
        F.transform("_ids", lambda e: e["uuid"]).alias("uuids"),
        F.lit(name).alias("name"),
    ).withColumn("esQuery", search_query(F.col("uuids"), "null"))


def chain_windows(alerts: DataFrame, group: list[str], gap_s: int = 0) -> DataFrame:
    """Label each fired window with its chain: windows at most ``gap_s`` seconds apart (0: overlapping or touching).

    Gaps and islands: ordered by start, a window opens a new chain when it
    starts more than the gap after every earlier window of the group has ended. Adds ``chain``.
    """
    order = Window.partitionBy(*group).orderBy("window_start", "window_end")
    reach = F.max(F.unix_micros("window_end")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reach.isNull() | (F.unix_micros("window_start") > reach + gap_s * 1_000_000), 1).otherwise(0)
    marked = alerts.withColumn("_opens", opens)
    return marked.withColumn(
        "chain", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0))).drop("_opens")
