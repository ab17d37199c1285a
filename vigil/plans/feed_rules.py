"""Single-rule replays over the landed log feed.

Each job decodes the feed, applies one rule from ``rulebook`` and returns
its alerts: ``[key,] window_start, window_end, event_count, uuids, name,
shortDesc, desc, esQuery``. Evidence ids are the events' ``uuid`` texts in
event-time order, then by id with NULL first; repeated deliveries count
again, as they did on the wire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.jsontext import field, key_of
from vigil.operators.decode import rejects_of, events_of
from vigil.operators.catalog import catalog_alerts
from vigil.operators.rules import FeedRule, rule_condition
from vigil.operators.windows import WindowSpec, collect_windows
from vigil.plans import rulebook
from vigil.plans.duckdb_sql import rule_alerts_sql
from vigil.plans.feed import decoded_feed, feed_events, stored_matches, with_uuid
from vigil.sources.sinks import join_path, read_table, write_alert_messages, write_table
from vigil.workspace import run_dir

RULE_ALERT_COLUMNS = ["window_start", "window_end", "event_count", "uuids", "name", "shortDesc", "desc", "esQuery"]


def replay_rule(spark: SparkSession, tables_dir: str, rule: FeedRule) -> DataFrame:
    """Alerts of ``rule`` over the whole decoded feed."""
    return replay_on_events(feed_events(spark, tables_dir), rule)


def replay_on_events(events: DataFrame, rule: FeedRule) -> DataFrame:
    """Alerts of one rule over decoded events, through the one-pass rule evaluator.

    The evaluator computes each field's text once per event in a projection
    (where Spark shares repeated sub-expressions) instead of in a filter.
    """
    lead = ["key"] if rule.key_field else []
    return catalog_alerts(events, [rule], keep=stored_matches).select(*lead, *RULE_ALERT_COLUMNS)


def feed_rule_alert_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the brute-force rule and persist its results.

    Writes, under a fresh run folder: the quarantined messages with their
    reject reason, the alert table, and one pretty JSON message per alert.
    Returns the alert table as written.
    """
    out = run_dir(spark, "feed_rule_alert_replay")
    decoded = decoded_feed(spark, tables_dir)
    write_table(
        rejects_of(decoded).select("topic", "kafka_partition", "msg_offset", "msg_key", "broker_time", "reason",
                                   F.col("msg_value").alias("raw")),
        join_path(out, "quarantine"))
    alerts = replay_on_events(with_uuid(events_of(decoded)), rulebook.SSH_BRUTEFORCE)
    write_table(alerts, join_path(out, "alerts"))
    stored = read_table(spark, join_path(out, "alerts"))
    write_alert_messages(stored, join_path(out, "messages"))
    return stored


def threshold_tumbling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unkeyed tumbling rule: hours of the app fleet with more than 40 server errors."""
    return replay_rule(spark, tables_dir, rulebook.SERVER_ERRORS)


def threshold_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unkeyed sliding rule: minutes (every 20 s) with more than 30 errors on any topic."""
    return replay_rule(spark, tables_dir, rulebook.ANY_ERROR_EVERYWHERE)


def threshold_keyed_tumbling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed tumbling rule: hosts with more than two high-severity events in half an hour."""
    return replay_rule(spark, tables_dir, rulebook.HIGH_SEVERITY)


def password_spray_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed sliding rule on accounts: more than three failed logins in an hour."""
    return replay_rule(spark, tables_dir, rulebook.PASSWORD_SPRAY)


def admin_probe_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed tumbling rule with a value list: probes of sensitive paths per host."""
    return replay_rule(spark, tables_dir, rulebook.ADMIN_PROBE)


def dotted_key_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unkeyed sliding rule on the literal key ``http.status`` (never a path)."""
    return replay_rule(spark, tables_dir, rulebook.DOTTED_FIELD)


def dst_port_denied_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed tumbling rule grouped by a field whose JSON type varies."""
    return replay_rule(spark, tables_dir, rulebook.DST_PORT_DENIED)


def gapped_window_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed rule whose slide exceeds its size: sudo bursts sampled per host."""
    return replay_rule(spark, tables_dir, rulebook.SUDO_BURST)


def window_collect_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every per-source one-minute window of denied or reset connections, with all its events.

    The shared step of every threshold rule, shown with a threshold of zero:
    each window lists ``(event_time, uuid, raw)`` per event occurrence.
    """
    events = feed_events(spark, tables_dir).where(
        rule_condition(FeedRule("collect", "event_type", ("conn_denied", "conn_reset"), WindowSpec(60), 0)))
    return collect_windows(
        events,
        time_col="event_time",
        spec=WindowSpec(60),
        evidence=[F.col("event_time"), F.col("uuid"), F.col("msg_value").alias("raw")],
        key=key_of(field("payload", "src_ip")),
        threshold=0,
    )


# DuckDB statements of what each single-rule replay returns.
SSH_BRUTEFORCE_ALERTS_SQL = rule_alerts_sql(rulebook.SSH_BRUTEFORCE)
SERVER_ERROR_ALERTS_SQL = rule_alerts_sql(rulebook.SERVER_ERRORS)
ANY_ERROR_ALERTS_SQL = rule_alerts_sql(rulebook.ANY_ERROR_EVERYWHERE)
HIGH_SEVERITY_ALERTS_SQL = rule_alerts_sql(rulebook.HIGH_SEVERITY)
PASSWORD_SPRAY_ALERTS_SQL = rule_alerts_sql(rulebook.PASSWORD_SPRAY)
ADMIN_PROBE_ALERTS_SQL = rule_alerts_sql(rulebook.ADMIN_PROBE)
DOTTED_FIELD_ALERTS_SQL = rule_alerts_sql(rulebook.DOTTED_FIELD)
DST_PORT_DENIED_ALERTS_SQL = rule_alerts_sql(rulebook.DST_PORT_DENIED)
SUDO_BURST_ALERTS_SQL = rule_alerts_sql(rulebook.SUDO_BURST)
