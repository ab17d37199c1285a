"""Decoded events kept for later searches, so that a new rule need not parse the whole feed again.

Beside its payload, a stored event has the texts of the fields that rules filter on as
columns of their own. Files are sorted by them, field after field. A filter on such a
column reaches the Parquet scan, which then passes over the stretches of a file that
cannot hold the values. Sorting happens inside each task: storing the feed takes no shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType, VariantType

from vigil.functions.jsontext import field, text_of
from vigil.operators.catalog import catalog_alerts, runnable_rules
from vigil.operators.decode import decode_events
from vigil.operators.rules import FeedRule
from vigil.plans.feed import stored_matches, with_uuid
from vigil.sources.sinks import join_path
from vigil.sources.snapshots import read_log, write_version
from vigil.sources.tables import read_detection_rules, read_log_feed
from vigil.workspace import run_dir

#: Scans skip whole row groups, so these are smaller than Parquet's usual 128 MB.
ROW_GROUP_BYTES = 16 << 20


def event_schema(fields: list[str]) -> StructType:
    """Columns of a store that keeps the texts of ``fields``."""
    texts = StructType([StructField(f, StringType()) for f in fields])
    return StructType([StructField("topic", StringType()), StructField("event_time", TimestampType()),
                       StructField("uuid", StringType()), StructField("payload", VariantType()), StructField("texts", texts)])


def store_events(feed: DataFrame, store: str, version: int, fields: list[str], row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Add the events among new feed messages to ``store``; a repeated ``version`` adds nothing.

    ``fields`` are the names that filters may use, the commonest first; there must be at least one.
    """
    texts = F.struct(*[text_of(field("payload", f)).alias(f) for f in fields]).alias("texts")
    events = with_uuid(decode_events(feed)).select("topic", "event_time", "uuid", "payload", texts)
    write_version(events.sortWithinPartitions("texts", "event_time"), store, version, {"parquet.block.size": row_group_bytes})


def stored_events(spark: SparkSession, store: str, fields: list[str], rules: list[FeedRule] | None = None) -> DataFrame:
    """The events of a store, or only those with a value that one of ``rules`` looks for.

    A rule on a field without a column of its own needs all events, so these are then returned.
    """
    events = read_log(spark, store, event_schema(fields))
    if rules is None or any(r.filter_field not in fields for r in rules):
        return events
    wanted: dict[str, set[str]] = {}
    for rule in rules:
        wanted.setdefault(rule.filter_field, set()).update(rule.filter_values)
    return events.where(reduce(or_, [F.col("texts")[f].isin(*sorted(values)) for f, values in wanted.items()], F.lit(False)))


def stored_event_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of every runnable rule, each searched for in stored events instead of the feed's messages."""
    rules = runnable_rules(read_detection_rules(spark, tables_dir))
    store = join_path(run_dir(spark, "stored_event_replay"), "events")
    fields = list(dict.fromkeys(["event_type", *(r.filter_field for r in rules)]))
    store_events(read_log_feed(spark, tables_dir), store, 0, fields)
    return catalog_alerts(stored_events(spark, store, fields, rules), rules, keep=stored_matches)
