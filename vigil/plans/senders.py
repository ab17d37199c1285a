"""Log senders that fall silent: rules that count events cannot see a source that sends none."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.plans.feed import stored_matches
from vigil.sources.sinks import join_path, read_table, write_table
from vigil.sources.tables import read_log_feed
from vigil.workspace import run_dir

# A sender is watched from this long after its first message.
LEARNING_US = 86_400_000_000
# Arrivals are compared within an hour first, then hour by hour, so that a busy sender is spread over many tasks.
SLOT_US = 3_600_000_000


def record_silences(arrivals: DataFrame) -> DataFrame:
    """Silences longer than all earlier ones of their sender: ``sender, silent_since, resumed_at, silence_s, longest_before_s``.

    ``arrivals`` holds ``sender, at``. A silence lasts from one arrival to the next, the last one to the latest
    arrival of any sender, NULL senders included. Silences of a sender's first day are only learnt from.
    """
    end = arrivals.agg(F.max(F.unix_micros("at"))).first()[0]
    seen = stored_matches(arrivals.where(F.col("sender").isNotNull() & F.col("at").isNotNull())
                          .select("sender", F.unix_micros("at").alias("t")).distinct()
                          .withColumn("slot", F.floor(F.col("t") / SLOT_US)))
    by_slot = Window.partitionBy("sender").orderBy("slot")
    slots = seen.groupBy("sender", "slot").agg(F.min("t").alias("first")).select(
        "sender", "slot", F.lead("first").over(by_slot).alias("next_slot"), F.min("first").over(by_slot).alias("sender_first"))

    in_slot = Window.partitionBy("sender", "slot").orderBy("t")
    earlier = in_slot.rowsBetween(Window.unboundedPreceding, -1)
    silent = (seen.join(slots, ["sender", "slot"])
              .withColumn("next", F.coalesce(F.lead("t").over(in_slot), F.col("next_slot")))
              .withColumn("silence", F.coalesce("next", F.lit(end).cast("long")) - F.col("t"))
              .withColumn("longest_in_slot", F.max("silence").over(earlier)))
    before_slot = silent.groupBy("sender", "slot").agg(F.max("silence").alias("longest")).select(
        "sender", "slot", F.max("longest").over(by_slot.rowsBetween(Window.unboundedPreceding, -1)).alias("longest_before_slot"))
    longest = F.greatest("longest_in_slot", "longest_before_slot")
    return (silent.where(F.col("t") >= F.col("sender_first") + LEARNING_US).join(before_slot, ["sender", "slot"])
            .where(F.col("silence") > longest)
            .select("sender", F.timestamp_micros("t").alias("silent_since"), F.timestamp_micros("next").alias("resumed_at"),
                    (F.col("silence") / 1e6).alias("silence_s"), (longest / 1e6).alias("longest_before_s")))


def silent_sender_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return an alert for each record silence of a producer of the log feed."""
    arrivals = read_log_feed(spark, tables_dir).select(F.col("msg_key").alias("sender"), F.col("broker_time").alias("at"))
    path = join_path(run_dir(spark, "silent_sender_alerts"), "alerts")
    write_table(record_silences(arrivals), path)
    return read_table(spark, path)
