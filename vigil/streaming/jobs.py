"""Continuous versions of the detection and ingest jobs.

Every builder here is a plain ``DataFrame -> DataFrame`` function on a
streaming feed; ``run_*`` functions attach sinks and checkpoints and start
the queries. The event-time watermark is set once, on all decoded traffic
and before any rule filter, and is shared by every rule of a query, so a
rule that matches nothing never holds the others back. Each window fires
once, when the watermark passes its end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.alerttext import ALERT_FIELDS, alert_json, search_query
from vigil.functions.jsontext import field, key_of, string_of, text_of
from vigil.operators.decode import decode, events_of, rejects_of
from vigil.operators.rule_index import match_rules, rule_rows
from vigil.operators.rules import FeedRule, rule_condition
from vigil.operators.windows import closed_by_watermark, late_window_count, watermark, window_starts, with_window
from vigil.plans.ingest import ingest_rows, typed_auth
from vigil.sources.sinks import join_path
from vigil.sources.parted import day_of
from vigil.sources.snapshots import read_before, write_version
from vigil.streaming.runner import run_until_drained, start_file_sink, start_merging_sink, trigger_options

WATERMARK_DELAY_S = 10
# Redelivered copies closer than this to the first arrival are dropped.
DEDUP_HORIZON_S = 600
# How long the first arrival of an event id is remembered.
DEDUP_MEMORY_S = 3600

CATALOG_STREAM_COLUMNS = ["name", "key", "window_start", "window_end", "event_count", "uuids",
                          "shortDesc", "desc", "esQuery"]


def watermarked_events(feed: DataFrame, delay_s: int = WATERMARK_DELAY_S, cap_at_arrival: bool = False) -> DataFrame:
    """Decoded events of a feed stream with ``uuid`` text and the shared event-time watermark.

    With ``cap_at_arrival``, an event dated after its arrival counts as happening then. One sender whose clock
    runs fast would otherwise close the windows of all others.
    """
    # The field is a column of its own first, so that it is looked up once and not for each use in `text_of`.
    events = events_of(decode(feed)).withColumn("uuid", field("payload", "uuid")).withColumn("uuid", text_of(F.col("uuid")))
    if cap_at_arrival:
        events = events.withColumn("event_time", F.least("event_time", "broker_time"))
    return watermark(events, "event_time", delay_s)


def with_message(alerts: DataFrame) -> DataFrame:
    """Add ``message``: the alert's wire form, pretty JSON of its five public fields."""
    return alerts.withColumn("message", alert_json(ALERT_FIELDS))


def rules_alert_stream(events: DataFrame, rules: list[FeedRule], delay_s: int = WATERMARK_DELAY_S) -> DataFrame:
    """Alerts of all rules over one watermarked event stream: one source and one state, whatever the number of rules.

    The rules are data that each micro-batch joins with, and the state is kept by rule name and version. A query may
    therefore go on from its checkpoint with other rules: new ones start to count, the windows of those that stay are
    kept, and windows that a removed one has open still fire when they close.
    """
    matched = match_rules(events, rules, ["event_time", "uuid"]).join(rule_rows(events.sparkSession, rules), "rule_id")
    starts = F.explode(window_starts(F.unix_micros("event_time"), F.col("size_us"), F.col("slide_us"))).alias("start_us")
    windows = matched.select("*", starts).select(
        "name", "version", "key", F.timestamp_micros("start_us").alias("window_start"),
        closed_by_watermark(F.timestamp_micros(F.col("start_us") + F.col("size_us")), "window_end", delay_s),
        F.struct("event_time", "uuid").alias("event"), F.struct("threshold", "shortDesc", "desc").alias("rule"))
    return (windows.groupBy("name", "version", "key", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("event_count"), F.collect_list("event").alias("events"), F.first("rule").alias("rule"))
            .where(F.col("event_count") > F.col("rule.threshold"))
            .select("name", "version", "key", "window_start", "window_end", "event_count",
                    F.transform(F.sort_array("events"), lambda e: e["uuid"]).alias("uuids"), "rule.shortDesc", "rule.desc")
            .withColumn("esQuery", search_query(F.col("uuids"), "null")))


def suppressed_rule_stream(events: DataFrame, rule: FeedRule) -> DataFrame:
    """A keyed rule whose fired windows merge into buckets twice the window size.

    Two chained event-time aggregations: windows, then buckets keyed by each
    fired window's last instant (``window_time``). Ids are kept once per
    bucket, ordered by their earliest event time.
    """
    key = key_of(field("payload", rule.key_field))
    rows = events.where(rule_condition(rule)).select(key.alias("key"), "event_time", "uuid")
    rows = rows.where(F.col("key").isNotNull())
    windows = (with_window(rows, "event_time", rule.window)
               .groupBy("key", "window")
               .agg(F.count(F.lit(1)).alias("event_count"),
                    F.collect_list(F.struct("event_time", "uuid")).alias("events"))
               .where(F.col("event_count") > rule.threshold))
    bucket_s = 2 * rule.window.size_s
    buckets = windows.groupBy(
        "key", F.window(F.window_time("window"), f"{bucket_s} seconds").alias("bucket")).agg(
        F.count(F.lit(1)).alias("window_count"), F.flatten(F.collect_list("events")).alias("_all"))
    # In order of time, the first of each id is its earliest event.
    ids = F.array_distinct(F.transform(F.sort_array("_all"), lambda e: e["uuid"]))
    return buckets.select(
        "key", F.col("bucket.start").alias("bucket_start"), F.col("bucket.end").alias("bucket_end"),
        "window_count", ids.alias("uuids"),
    ).select("key", "bucket_start", "bucket_end", "window_count",
             F.size("uuids").cast("long").alias("uuid_count"), "uuids",
             F.lit(rule.name).alias("name")).withColumn("esQuery", search_query(F.col("uuids"), "null"))


REJECT_COUNT_COLUMNS = "topic string, reason string, rejects long, last_arrival timestamp"
LIVE_COUNT_COLUMNS = "host string, window_start timestamp, window_end timestamp, events long"


def reject_counts_stream(feed: DataFrame) -> DataFrame:
    """Running count and latest arrival of undecodable messages per topic and reason."""
    return rejects_of(decode(feed)).groupBy("topic", "reason").agg(
        F.count(F.lit(1)).alias("rejects"), F.max("broker_time").alias("last_arrival"))


def live_window_counts_stream(feed: DataFrame, size_s: int = 300, delay_s: int = WATERMARK_DELAY_S) -> DataFrame:
    """Per host and five-minute window, the events counted so far.

    The watermark follows all decoded events. Only time and host pass it: columns are not pruned below a watermark.
    """
    events = events_of(decode(feed)).select("event_time", field("payload", "host").alias("host"))
    events = events.withColumn("host", text_of(F.col("host")))
    hosts = watermark(events, "event_time", delay_s).where(F.col("host").isNotNull())
    return hosts.groupBy("host", F.window("event_time", f"{size_s} seconds")).agg(
        F.count(F.lit(1)).alias("events")).select(
        "host", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "events")


DEDUP_COLUMNS = "topic string, kafka_partition int, msg_offset long, uuid string, event_time timestamp, broker_time timestamp"
FIRST_ARRIVALS = "id string, first timestamp"


def first_arrival_writer(out_dir: str):
    """A ``foreachBatch`` function appending decoded events without their redelivered copies to ``out_dir/events``.

    An event id's first arrival passes, however late its partition lags; copies pass only when they arrive
    more than ``DEDUP_HORIZON_S`` after it. First arrivals are remembered for ``DEDUP_MEMORY_S``, in a table
    that each batch replaces. Events whose ``uuid`` is not a JSON string always pass.
    """
    firsts_root, events_root = join_path(out_dir, "first_arrivals"), join_path(out_dir, "events")
    columns = ["topic", "kafka_partition", "msg_offset", "uuid", "event_time", "broker_time"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        known = read_before(batch.sparkSession, firsts_root, batch_id, FIRST_ARRIVALS)
        batch = batch.persist()
        named = batch.where(F.col("id").isNotNull())
        arrival = F.struct("broker_time", "topic", "kafka_partition", "msg_offset", "event_time", "uuid")
        ids = (named.groupBy("id").agg(F.min(arrival).alias("row"), F.max("broker_time").alias("last"))
               .join(known, "id", "left")
               .withColumn("reopens", F.least("first", "row.broker_time") + F.expr(f"INTERVAL {DEDUP_HORIZON_S} SECONDS")))
        new = ids.where(F.col("first").isNull() | (F.col("row.broker_time") < F.col("first"))).select("row.*")
        again = (named.join(ids.where(F.col("last") > F.col("reopens")).select("id", "reopens"), "id")
                 .where(F.col("broker_time") > F.col("reopens")))
        passed = [rows.select(*columns) for rows in (batch.where(F.col("id").isNull()), new, again)]
        write_version(reduce(DataFrame.unionByName, passed), events_root, batch_id)

        oldest = batch.agg(F.max("broker_time") - F.expr(f"INTERVAL {DEDUP_MEMORY_S} SECONDS")).first()[0]
        firsts = (known.unionByName(named.select("id", F.col("broker_time").alias("first")))
                  .groupBy("id").agg(F.min("first").alias("first")))
        write_version(firsts if oldest is None else firsts.where(F.col("first") >= F.lit(oldest)), firsts_root, batch_id)
        batch.unpersist()
    return write_batch


# Running the jobs: each takes a streaming feed and an output folder it owns.

def run_rule_alerts(feed: DataFrame, rules: list[FeedRule], out_dir: str, available_now: bool = True,
                    cap_at_arrival: bool = False) -> None:
    """Alerts of ``rules`` appended (with their wire message) to ``out_dir/alerts``; rejects quarantined.

    A later run on the same ``out_dir`` goes on where this one stopped, with whatever rules it is given.
    """
    alerts = with_message(rules_alert_stream(watermarked_events(feed, cap_at_arrival=cap_at_arrival), rules))
    q1 = start_file_sink(alerts, join_path(out_dir, "alerts"), join_path(out_dir, "_checkpoints", "alerts"),
                         available_now=available_now)
    q2 = start_file_sink(quarantine_stream(feed), join_path(out_dir, "quarantine"),
                         join_path(out_dir, "_checkpoints", "quarantine"), available_now=available_now)
    if available_now:
        run_until_drained(q1, q2)


def quarantine_stream(feed: DataFrame) -> DataFrame:
    return rejects_of(decode(feed)).select("topic", "kafka_partition", "msg_offset", "msg_key", "broker_time",
                                           "reason", F.col("msg_value").alias("raw"))


def run_typed_rule(stream: DataFrame, rule, time_col: str, out_dir: str, available_now: bool = True) -> None:
    """A typed-table rule on a stream: watermark on every row, then the rule, appended to ``out_dir/alerts``."""
    alerts = with_message(rule(watermark(stream, time_col, WATERMARK_DELAY_S)))
    q = start_file_sink(alerts, join_path(out_dir, "alerts"), join_path(out_dir, "_checkpoints", "alerts"),
                        available_now=available_now)
    if available_now:
        run_until_drained(q)


def run_suppressed_rule(feed: DataFrame, rule: FeedRule, out_dir: str, available_now: bool = True) -> None:
    merged = suppressed_rule_stream(watermarked_events(feed), rule)
    q = start_file_sink(merged, join_path(out_dir, "alerts"), join_path(out_dir, "_checkpoints", "alerts"),
                        available_now=available_now)
    if available_now:
        run_until_drained(q)


def run_feed_ingest(feed: DataFrame, out_dir: str, available_now: bool = True) -> None:
    """Decoded events to ``out_dir/events`` and rejects to ``out_dir/quarantine``; nothing is late."""
    rows = ingest_rows(decode(feed))
    q1 = start_file_sink(rows.where(F.col("reason").isNull()), join_path(out_dir, "events"),
                         join_path(out_dir, "_checkpoints", "events"), available_now=available_now)
    q2 = start_file_sink(rows.where(F.col("reason").isNotNull()), join_path(out_dir, "quarantine"),
                         join_path(out_dir, "_checkpoints", "quarantine"), available_now=available_now)
    if available_now:
        run_until_drained(q1, q2)


def run_typed_auth(feed: DataFrame, out_dir: str, available_now: bool = True) -> None:
    """Typed authentication rows to ``out_dir/auth``; undecodable messages to ``out_dir/quarantine``."""
    q1 = start_file_sink(typed_auth(events_of(decode(feed))), join_path(out_dir, "auth"),
                         join_path(out_dir, "_checkpoints", "auth"), available_now=available_now)
    q2 = start_file_sink(quarantine_stream(feed), join_path(out_dir, "quarantine"),
                         join_path(out_dir, "_checkpoints", "quarantine"), available_now=available_now)
    if available_now:
        run_until_drained(q1, q2)


def run_reject_counts(feed: DataFrame, out_dir: str, available_now: bool = True) -> None:
    """Running reject counts; read them with ``read_parts(spark, out_dir/counts, REJECT_COUNT_COLUMNS)``."""
    q = start_merging_sink(reject_counts_stream(feed), join_path(out_dir, "counts"),
                           join_path(out_dir, "_checkpoints", "counts"), ["topic", "reason"], F.lit(0),
                           available_now=available_now)
    if available_now:
        run_until_drained(q)


def run_live_window_counts(feed: DataFrame, out_dir: str, available_now: bool = True) -> None:
    """Live window counts, of which a batch rewrites only the days it changes.

    Read them with ``read_parts(spark, out_dir/counts, LIVE_COUNT_COLUMNS)``.
    """
    q = start_merging_sink(live_window_counts_stream(feed), join_path(out_dir, "counts"),
                           join_path(out_dir, "_checkpoints", "counts"), ["host", "window_start"], day_of("window_start"),
                           available_now=available_now)
    if available_now:
        run_until_drained(q)


def run_dedup(feed: DataFrame, out_dir: str, available_now: bool = True) -> None:
    """Decoded events without redelivered copies; read them with ``read_log(spark, out_dir/events, DEDUP_COLUMNS)``."""
    events = events_of(decode(feed)).select(
        "topic", "kafka_partition", "msg_offset", "event_time", "broker_time",
        text_of(field("payload", "uuid")).alias("uuid"), string_of(field("payload", "uuid")).alias("id"))
    q = (events.writeStream.foreachBatch(first_arrival_writer(out_dir))
         .option("checkpointLocation", join_path(out_dir, "_checkpoints", "events"))
         .trigger(**trigger_options(available_now)).start())
    if available_now:
        run_until_drained(q)


LATE_LOG_COLUMNS = ("name string, topic string, kafka_partition int, msg_offset long, uuid string, event_time timestamp, "
                    "broker_time timestamp, cutoff timestamp, late_windows int")


def late_event_logger(rule: FeedRule, out_dir: str, delay_s: int = WATERMARK_DELAY_S):
    """A ``foreachBatch`` function logging the rule's events that arrive after their windows closed.

    The watermark a micro-batch runs under is the highest event time of all
    earlier batches minus the delay; it is kept in a small snapshot table
    next to the log. An event is logged once per arrival with the number of
    its windows already closed. A batch that is repeated writes what is missing
    of its log entry and its mark, and nothing twice.
    """
    mark_root = join_path(out_dir, "high_water")

    def log_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = read_before(spark, mark_root, batch_id, "high long").agg(F.max("high")).first()[0]
        cutoff = F.lit(None).cast("timestamp") if seen is None else F.timestamp_micros(
            F.lit(int(seen) - delay_s * 1_000_000))
        # Only these columns are kept for both outputs, not the messages.
        matches = rule_condition(rule) & field("payload", rule.key_field).isNotNull()
        batch = batch.select("topic", "kafka_partition", "msg_offset", "uuid", "event_time", "broker_time",
                             matches.alias("matches")).persist()
        late = (batch.where("matches")
                .select(F.lit(rule.name).alias("name"), "topic", "kafka_partition", "msg_offset", "uuid",
                        "event_time", "broker_time", cutoff.alias("cutoff"))
                .withColumn("late_windows", late_window_count(F.col("event_time"), F.col("cutoff"), rule.window))
                .where(F.col("late_windows") >= 1))
        write_version(late, join_path(out_dir, "log"), batch_id)
        high = F.greatest(F.max(F.unix_micros("event_time")), F.lit(seen).cast("long"))
        write_version(batch.agg(high.alias("high")), mark_root, batch_id)
        batch.unpersist()
    return log_batch


def run_late_event_log(feed: DataFrame, rule: FeedRule, out_dir: str, available_now: bool = True) -> None:
    """Side log of the events a streaming rule's watermark excluded from some of its windows."""
    events = events_of(decode(feed)).withColumn("uuid", text_of(field("payload", "uuid")))
    q = (events.writeStream.foreachBatch(late_event_logger(rule, out_dir))
         .option("checkpointLocation", join_path(out_dir, "_checkpoints", "late"))
         .trigger(**trigger_options(available_now)).start())
    if available_now:
        run_until_drained(q)
