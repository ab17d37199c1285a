"""Starting streaming queries and the sinks they write.

Append-only results go to Spark's file sink, which commits each micro-batch
exactly once through its own log, so a restart from the checkpoint neither
loses nor repeats rows. Results that change (running counts, live windows)
are merged per micro-batch into a table of parts: batch ``n`` rewrites the
parts it touches as version ``n``, and a retried batch finds its version
already committed and skips it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigil.sources.parted import merge_parts

# The checkpoint interval of the production jobs.
CHECKPOINT_INTERVAL = "10 seconds"


def trigger_options(available_now: bool) -> dict:
    """``availableNow`` drains what is there and stops (replays, backfills); else every 10 s."""
    return {"availableNow": True} if available_now else {"processingTime": CHECKPOINT_INTERVAL}


def start_file_sink(df: DataFrame, path: str, checkpoint: str, *, available_now: bool = True,
                    name: str | None = None, partition_by: list[str] | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder, checkpointed at ``checkpoint``."""
    writer = (df.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append")
              .trigger(**trigger_options(available_now)))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_kafka_sink(alerts: DataFrame, options: dict[str, str], checkpoint: str, *,
                     available_now: bool = False) -> StreamingQuery:
    """Publish each alert's ``message`` as the value of one Kafka message (needs the Kafka connector).

    ``options`` come from ``vigil.streaming.feeds.kafka_sink_options``. Kafka may receive a message again
    after a restart; consumers tell alerts apart by their content.
    """
    return (alerts.select(F.col("message").alias("value")).writeStream.format("kafka").options(**options)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**trigger_options(available_now)).start())


def run_until_drained(*queries: StreamingQuery) -> None:
    """Wait for ``availableNow`` queries to finish, however long the backlog; re-raise a failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name or q.id} failed: {q.exception()}")


def start_merging_sink(df: DataFrame, root: str, checkpoint: str, keys: list[str], part: Column, *,
                       output_mode: str = "update", available_now: bool = True) -> StreamingQuery:
    """Upsert a changing result by ``keys`` into a table of parts; see ``vigil.sources.parted``."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_parts(batch, root, keys, part, batch_id)
    return (df.writeStream.foreachBatch(merge)
            .option("checkpointLocation", checkpoint).outputMode(output_mode)
            .trigger(**trigger_options(available_now)).start())
