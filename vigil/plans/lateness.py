"""Which events a strict event-time watermark would have excluded on replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.jsontext import field
from vigil.operators.decode import events_of
from vigil.operators.rules import rule_condition
from vigil.operators.scan import max_before
from vigil.operators.windows import late_window_count
from vigil.plans import rulebook
from vigil.plans.feed import decoded_feed, stored_matches, with_uuid

ARRIVAL = ["broker_time", "topic", "kafka_partition", "msg_offset"]
WATERMARK_DELAY_S = 10
# Width of the arrival slices the running maximum is computed in.
ARRIVAL_BUCKET_S = 1


def seen_before(events: DataFrame) -> DataFrame:
    """``seen_max`` for each arrival: the highest event time among all events that arrived strictly earlier."""
    bucket = F.floor(F.unix_micros("broker_time") / F.lit(ARRIVAL_BUCKET_S * 1_000_000))
    return max_before(events, ARRIVAL, "event_time", bucket, "seen_max")


def late_event_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed-login events late for at least one of their brute-force windows.

    The cut-off for an event is the highest event time among all decoded
    events that arrived strictly before it, minus the 10 s delay. An event is
    late for a window when the cut-off is at or after the window's end.
    """
    rule = rulebook.SSH_BRUTEFORCE
    events = with_uuid(events_of(decoded_feed(spark, tables_dir)))
    matches = rule_condition(rule) & field("payload", rule.key_field).isNotNull()
    # All arrivals move the cut-off, so all are stored, in a few short columns.
    arrivals = stored_matches(events.select(*ARRIVAL, "event_time", matches.alias("matches"),
                                            F.when(matches, F.col("uuid")).alias("uuid")))
    joined = arrivals.where("matches").join(seen_before(arrivals), ARRIVAL).select(
        "topic", "kafka_partition", "msg_offset", "uuid", "event_time", "broker_time",
        F.timestamp_micros(F.unix_micros("seen_max") - F.lit(WATERMARK_DELAY_S * 1_000_000)).alias("cutoff"))
    late = late_window_count(F.col("event_time"), F.col("cutoff"), rule.window)
    return joined.withColumn("late_windows", late).where(F.col("late_windows") >= 1)
