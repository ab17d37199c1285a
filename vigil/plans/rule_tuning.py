"""What a change of settings would do: watermark delays, and new versions of rules."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.jsontext import string_of
from vigil.operators.catalog import compiled, runnable_rules, usable_versions, version_changes, version_pairs, window_counts
from vigil.operators.decode import events_of
from vigil.plans.feed import decoded_feed, feed_events, stored_matches
from vigil.plans.lateness import ARRIVAL, seen_before
from vigil.plans.triage import latest_verdicts
from vigil.sources.tables import read_alert_triage, read_detection_rules

# Watermark delays to compare, in seconds; streams run with 10.
DELAYS_S = (0, 10, 60, 600, 3600, 86_400)


def watermark_delay_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalog rule and watermark delay, how many alerts of the replay a stream would keep, trim or lose.

    An event is late for a window once the highest event time that arrived before it, minus the
    delay, reaches the window's end. Every window is counted once, with one count per delay.
    """
    rules = runnable_rules(read_detection_rules(spark, tables_dir))
    events = events_of(decoded_feed(spark, tables_dir))
    # A narrow copy of all arrivals; the running maximum reads it several times.
    seen = seen_before(stored_matches(events.select(*ARRIVAL, "event_time")))
    margin = F.unix_micros("seen_max") - F.unix_micros("window_end")
    in_time = {f"in_time_{d}": F.count_if(F.col("seen_max").isNull() | (margin < d * 1_000_000)) for d in DELAYS_S}
    counts = window_counts(events, rules, carried=ARRIVAL, extend=lambda matched: matched.join(seen, ARRIVAL),
                           measures=in_time)

    catalog = spark.createDataFrame([(r.name, r.threshold) for r in rules], "name string, threshold int")
    per_delay = F.explode(F.array(*[
        F.struct(F.lit(d).cast("long").alias("delay_s"), F.col(f"in_time_{d}").alias("kept")) for d in DELAYS_S]))
    fired = (counts.join(catalog, "name").where(F.col("event_count") > F.col("threshold"))
             .select("name", "threshold", "event_count", per_delay.alias("at"))
             .withColumn("stays", F.col("at.kept") > F.col("threshold"))
             .groupBy("name", "at.delay_s").agg(
                 F.count(F.lit(1)).alias("replay"), F.count_if("stays").alias("kept"),
                 F.count_if(F.col("stays") & (F.col("at.kept") < F.col("event_count"))).alias("trimmed")))
    grid = catalog.select("name", F.explode(F.array(*[F.lit(d).cast("long") for d in DELAYS_S])).alias("delay_s"))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return grid.join(fired, ["name", "delay_s"], "left").select(
        F.col("name").alias("rule_name"), "delay_s", number("replay").alias("replay_alerts"),
        number("kept").alias("kept_alerts"), number("trimmed").alias("trimmed_alerts"),
        (number("replay") - number("kept")).alias("lost_alerts"))


def rule_version_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows that the newest version of a rule flags and the one before does not, or the reverse."""
    pairs = version_pairs(read_detection_rules(spark, tables_dir))
    versions = spark.createDataFrame([(old["rule_name"], old["version"], new["version"]) for old, new in pairs],
                                     "name string, old_version int, new_version int")
    changes = version_changes(feed_events(spark, tables_dir), [(compiled(old), compiled(new)) for old, new in pairs],
                              ["topic", "kafka_partition", "msg_offset"], keep=stored_matches)
    return changes.join(versions, "name").select(
        F.col("name").alias("rule_name"), "old_version", "new_version",
        F.when(F.col("added"), "added").otherwise("removed").alias("change"),
        "topic", "kafka_partition", "msg_offset", "event_time", "uuid")


def rule_verdict_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many confirmed attacks and false alarms, by the analysts' verdicts, each version of each rule would raise.

    A version raises a reviewed window if it fires one of the same key that overlaps it.
    """
    rules = usable_versions(read_detection_rules(spark, tables_dir))
    versions = spark.createDataFrame([(str(i), r.name, r.version, r.threshold, r.window.size_s) for i, r in enumerate(rules)],
                                     "name string, rule_name string, version int, threshold int, window_s long")
    counts = window_counts(events_of(decoded_feed(spark, tables_dir)), [replace(r, name=str(i)) for i, r in enumerate(rules)])
    fired = stored_matches(counts.join(versions, "name").where(F.col("event_count") > F.col("threshold"))
                           .select(F.col("name").alias("by"), "key", string_of(F.try_parse_json("key")).alias("key_text"),
                                   "window_start", "window_end"))

    # Unkeyed alerts belong to reviews without a key; keys other than JSON strings to none.
    named = fired.where(F.col("key").isNull() | F.col("key_text").isNotNull()).withColumnRenamed("window_start", "fired_at")
    reviews = (latest_verdicts(read_alert_triage(spark, tables_dir))
               .where(F.col("verdict").isin("true_positive", "false_positive", "benign"))
               .select("rule_name", "group_key", "window_start", (F.col("verdict") == "true_positive").alias("attack"))
               .join(versions, "rule_name"))
    window_end = F.timestamp_micros(F.unix_micros("window_start") + F.col("window_s") * 1_000_000)
    overlap = (F.col("fired_at") < window_end) & (F.col("window_end") > F.col("window_start"))
    judged = (reviews.join(named, (F.col("name") == F.col("by")) & F.col("group_key").eqNullSafe(F.col("key_text")) & overlap, "left")
              .groupBy("name", "group_key", "window_start", "attack").agg((F.count("by") > 0).alias("raised"))
              .groupBy("name").agg(F.count_if("attack").alias("attacks"), F.count_if(F.col("attack") & F.col("raised")).alias("attacks_raised"),
                                   F.count_if(~F.col("attack")).alias("false_alarms"),
                                   F.count_if(~F.col("attack") & F.col("raised")).alias("false_alarms_raised")))
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    share = lambda part, whole: F.when(whole > 0, part / whole)
    alerts = fired.groupBy(F.col("by").alias("name")).agg(F.count(F.lit(1)).alias("alerts"))
    return (versions.join(alerts, "name", "left").join(judged, "name", "left")
            .select("rule_name", "version", *map(number, ["alerts", "attacks", "attacks_raised", "false_alarms", "false_alarms_raised"]))
            .withColumn("precision", share(F.col("attacks_raised"), F.col("attacks_raised") + F.col("false_alarms_raised")))
            .withColumn("recall", share(F.col("attacks_raised"), F.col("attacks"))))
