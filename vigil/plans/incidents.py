"""From alerts to incidents: suppression, chains, shared-event groups, evidence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.jsontext import field, key_of, text_of
from vigil.functions.timefmt import utc_text
from vigil.operators.graph import connected_components
from vigil.operators.rules import FeedRule, rule_condition
from vigil.operators.suppress import chain_windows, suppress_fired
from vigil.operators.windows import window_bounds, with_window
from vigil.plans import rulebook
from vigil.plans.catalog_jobs import catalog_replay
from vigil.plans.feed import feed_events, stored_matches


def fired_evidence(events: DataFrame, rule: FeedRule, extra: list[str] | None = None) -> DataFrame:
    """One row per (fired window, event occurrence) of ``rule``.

    Matching events are stored once. Counts come first (a partial aggregate
    per window); only events of windows that fire travel on to the semi-join.
    """
    key = key_of(field("payload", rule.key_field)) if rule.key_field else F.lit(None).cast("string")
    rows = events.where(rule_condition(rule)).select(
        key.alias("key"), "event_time", "uuid", *(extra or []))
    if rule.key_field:
        rows = rows.where(F.col("key").isNotNull())
    windowed = with_window(stored_matches(rows), "event_time", rule.window)
    group = ["key", "window"]
    fired = (windowed.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") > rule.threshold).select(*group))
    hits = windowed.join(fired, on=[windowed["window"] == fired["window"], windowed["key"].eqNullSafe(fired["key"])],
                         how="left_semi")
    return hits.select("key", *window_bounds(rule.window), "event_time", "uuid", *(extra or []))


def suppressed_alerts(spark: SparkSession, tables_dir: str, rule: FeedRule) -> DataFrame:
    keyed = rule.key_field is not None
    evidence = fired_evidence(feed_events(spark, tables_dir), rule)
    return suppress_fired(evidence, rule.window, rule.name, keyed)


def suppress_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unkeyed all-topics error rule, fired windows merged into two-minute buckets."""
    return suppressed_alerts(spark, tables_dir, rulebook.ANY_ERROR_EVERYWHERE)


def suppress_overlaps_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The port-scan rule per source, fired windows merged into four-minute buckets."""
    return suppressed_alerts(spark, tables_dir, rulebook.PORT_SCAN)


def chained_window_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule and key, chains of overlapping or touching fired windows as one incident each."""
    alerts = catalog_replay(spark, tables_dir).select("name", "key", "window_start", "window_end",
                                                      "event_count", "uuids").checkpoint()
    # Grouping and window partitions treat a NULL key as one value, as unkeyed rules need.
    # All windows of one rule and key are put in order by one task, so their ids stay behind.
    chained = chain_windows(alerts.drop("uuids"), ["name", "key"])
    per_chain = chained.groupBy("name", "key", "chain").agg(
        F.min("window_start").alias("incident_start"), F.max("window_end").alias("incident_end"),
        F.count(F.lit(1)).alias("windows"), F.max("event_count").alias("peak_count"))
    chains = chained.select("name", F.col("key").alias("_key"), "window_start", "chain")
    ids = (alerts.select("name", "key", "window_start", "uuids").join(chains, ["name", "window_start"])
           .where(F.col("key").eqNullSafe(F.col("_key")))
           .select("name", "key", "chain", F.explode("uuids").alias("uuid")).where(F.col("uuid").isNotNull())
           .groupBy("name", "key", "chain").agg(F.countDistinct("uuid").alias("distinct_uuids")))
    on = [per_chain["name"] == ids["name"], per_chain["key"].eqNullSafe(ids["key"]), per_chain["chain"] == ids["chain"]]
    return per_chain.join(ids, on, "left").select(
        per_chain["name"], per_chain["key"], "incident_start", "incident_end", "windows",
        F.coalesce("distinct_uuids", F.lit(0)).cast("long").alias("distinct_uuids"), "peak_count")


def incident_merge_shared_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of all catalog rules grouped into incidents: alerts sharing an event, transitively."""
    alerts = catalog_replay(spark, tables_dir).select(
        F.concat_ws("|", "name", F.coalesce("key", F.lit("")),
                    utc_text(F.col("window_start"), "yyyy-MM-dd'T'HH:mm:ss'Z'")).alias("alert_id"),
        "name", "key", "window_start", "uuids").checkpoint()
    links = (alerts.select("alert_id", F.explode("uuids").alias("uuid"))
             .where(F.col("uuid").isNotNull()).distinct())
    labels = connected_components(alerts.select(F.col("alert_id").alias("node")),
                                  links.select(F.col("alert_id").alias("node"), F.col("uuid").alias("via")))
    tagged = alerts.join(labels, alerts["alert_id"] == labels["node"]).drop("node")
    per_incident = tagged.groupBy("component").agg(
        F.count(F.lit(1)).alias("incident_alerts"), F.countDistinct("name").alias("incident_rules"),
        F.min("window_start").alias("incident_start"))
    return tagged.join(per_incident, "component").select(
        "alert_id", "name", "key", "window_start", F.col("component").alias("incident_id"),
        "incident_alerts", "incident_rules", "incident_start")


def alert_evidence_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event of every brute-force alert, in alert order, with the fields analysts read first."""
    events = feed_events(spark, tables_dir).select(
        "*", text_of(field("payload", "user")).alias("user"), text_of(field("payload", "host")).alias("host"),
        F.col("msg_value").alias("raw"))
    evidence = fired_evidence(events, rulebook.SSH_BRUTEFORCE, extra=["user", "host", "raw"])
    order = Window.partitionBy("key", "window_start").orderBy(F.col("event_time"), F.col("uuid").asc_nulls_first())
    return evidence.select(
        "key", "window_start", F.row_number().over(order).alias("position"),
        "uuid", "event_time", "user", "host", "raw")
