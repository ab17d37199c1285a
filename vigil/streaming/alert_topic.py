"""Publishing stored alerts as messages of a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.alerttext import ALERT_FIELDS, alert_json
from vigil.plans.catalog_jobs import catalog_replay
from vigil.sources.sinks import join_path, write_table
from vigil.streaming.feeds import file_stream
from vigil.streaming.runner import run_until_drained, start_file_sink, trigger_options
from vigil.workspace import run_dir

ALERT_TOPIC = "log-output"


def alert_topic_rows(alerts: DataFrame, topic: str = ALERT_TOPIC) -> DataFrame:
    """``topic, key, value``: each alert as one message, its five public fields as pretty JSON."""
    return alerts.select(F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("key"),
                         alert_json(ALERT_FIELDS).alias("value"))


def publish_alerts(alerts: DataFrame, out_dir: str, topic: str = ALERT_TOPIC, brokers: str | None = None,
                   available_now: bool = True) -> None:
    """Append a stream of alerts to a Kafka topic, or to ``out_dir/messages`` where no broker is given.

    The checkpoint lies in ``out_dir``; a restart goes on where the last run stopped. Files never hold
    a message twice. Kafka may get the messages of an unfinished batch again.
    """
    rows, checkpoint = alert_topic_rows(alerts, topic), join_path(out_dir, "_checkpoints", "messages")
    if brokers:
        query = (rows.writeStream.format("kafka").option("kafka.bootstrap.servers", brokers)
                 .option("checkpointLocation", checkpoint).trigger(**trigger_options(available_now)).start())
    else:
        query = start_file_sink(rows, join_path(out_dir, "messages"), checkpoint, available_now=available_now)
    if available_now:
        run_until_drained(query)


def catalog_alert_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alerts of all catalog rules, stored as a table and published from there as messages."""
    run = run_dir(spark, "catalog_alert_messages")
    alerts = catalog_replay(spark, tables_dir)
    write_table(alerts, join_path(run, "alerts"))
    publish_alerts(file_stream(spark, join_path(run, "alerts"), alerts.schema, files_per_trigger=1000), run)
    return spark.read.parquet(join_path(run, "messages"))
