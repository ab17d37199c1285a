"""Following one attacker: cases across rules, and logins that succeed after many failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.alerttext import search_query
from vigil.functions.jsontext import field_key, field_text, string_of
from vigil.operators.alerts import AlertText
from vigil.operators.suppress import chain_windows
from vigil.plans.catalog_jobs import fired_windows
from vigil.plans.feed import feed_events, stored_matches
from vigil.plans.typed_rules import denied_flow_rule, login_burst_rule
from vigil.sources.sinks import join_path, read_table, write_table
from vigil.sources.tables import read_auth_events, read_conn_events
from vigil.workspace import run_dir

# Alerts of one source at most this far apart belong to one case.
CASE_GAP_S = 86_400
# A success counts as a guessed password after more than this many failures within the time before it.
GUESS_FAILURES = 8
GUESS_WITHIN_S = 600
LOGIN_AFTER_BURST = AlertText("login_after_burst", "Guessed password",
                              "Successful login after more than eight failures from one source in ten minutes.")


def source_attack_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources that tripped at least two rules, with all their alerts that lie close in time as one case.

    Only windows and counts are needed, so no evidence is collected. Writes the cases as a table.
    """
    columns = [F.col("key").alias("src_ip"), "name", "window_start", "window_end"]
    feed = fired_windows(spark, tables_dir, lambda rule: rule.key_field == "src_ip")
    feed = feed.withColumn("key", string_of(F.try_parse_json("key"))).where(F.col("key").isNotNull())
    alerts = (feed.select(*columns)
              .unionByName(login_burst_rule(read_auth_events(spark, tables_dir)).select(*columns))
              .unionByName(denied_flow_rule(read_conn_events(spark, tables_dir)).select(*columns)))
    per_rule = chain_windows(alerts, ["src_ip"], CASE_GAP_S).groupBy("src_ip", "chain", "name").agg(
        F.min("window_start").alias("first"), F.max("window_end").alias("last"), F.count(F.lit(1)).alias("n"))
    cases = per_rule.groupBy("src_ip", "chain").agg(
        F.min("first").alias("case_start"), F.max("last").alias("case_end"), F.sum("n").alias("alerts"),
        F.transform(F.sort_array(F.collect_list(F.struct("first", "name"))), lambda r: r["name"]).alias("rules"))
    path = join_path(run_dir(spark, "source_attack_cases"), "cases")
    write_table(cases.where(F.size("rules") >= 2).drop("chain"), path)
    return read_table(spark, path)


def logins_after_bursts(events: DataFrame) -> DataFrame:
    """One alert per successful login that follows a burst of failures of the same source.

    ``events`` holds ``key, event_time, uuid, user_name, ok`` and is read several times. It is cut into
    slots as long as the burst may last, and each failure also enters the next slot. So a busy source
    is spread over many tasks, and its slot has all that a success looks back on.
    """
    width = GUESS_WITHIN_S * 1_000_000
    timed = events.withColumn("t", F.unix_micros("event_time"))
    slot = F.floor(F.col("t") / width)
    slots = timed.select("*", F.explode(F.when(F.col("ok"), F.array(slot)).otherwise(F.array(slot, slot + 1))).alias("slot"))
    before = Window.partitionBy("key", "slot").orderBy("t").rangeBetween(-width, -1)
    hits = (slots.withColumn("event_count", F.count(F.when(~F.col("ok"), 1)).over(before))
            .where(F.col("ok") & (F.col("event_count") > GUESS_FAILURES)))

    # Successes at the same instant share their evidence.
    moments = hits.select("key", "slot", F.col("t").alias("at")).distinct()
    evidence = (slots.where(~F.col("ok")).join(moments, ["key", "slot"])
                .where((F.col("t") >= F.col("at") - width) & (F.col("t") < F.col("at")))
                .groupBy("key", F.col("at").alias("t"))
                .agg(F.sort_array(F.collect_list(F.struct("event_time", "uuid"))).alias("failures")))
    text = LOGIN_AFTER_BURST
    return hits.join(evidence, ["key", "t"]).select(
        "key", F.col("event_time").alias("login_time"), "uuid", "user_name", "event_count",
        F.concat(F.transform("failures", lambda e: e["uuid"]), F.array("uuid")).alias("uuids"),
        F.lit(text.name).alias("name"), F.lit(text.short_desc).alias("shortDesc"), F.lit(text.desc).alias("desc"),
    ).withColumn("esQuery", search_query(F.col("uuids"), "null"))


def login_after_burst_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the alerts for logins that succeed right after many failures."""
    logins = feed_events(spark, tables_dir).select(
        field_key("payload", "src_ip").alias("key"), "event_time", "uuid", field_text("payload", "user").alias("user_name"),
        field_text("payload", "event_type").alias("event_type"))
    logins = (logins.where(F.col("event_type").isin("login_failed", "login_ok") & F.col("key").isNotNull())
              .withColumn("ok", F.col("event_type") == "login_ok").drop("event_type"))
    path = join_path(run_dir(spark, "login_after_burst_alerts"), "alerts")
    write_table(logins_after_bursts(stored_matches(logins)), path)
    return read_table(spark, path)
