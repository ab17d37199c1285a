"""An alert table that stays right under at-least-once runs.

A detection job may run again over data it has seen (a retry, a backfill,
a late partition). Merging each run's alerts on (rule, key, window) keeps
one row per fired window: a repeated window replaces the stored one, a new
one is added, and windows the run did not produce stay as they were. A merge
is atomic and rewrites only the days on which it has alerts; running the same
merge again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators.rules import apply_rule
from vigil.operators.decode import decode_events
from vigil.plans import rulebook
from vigil.plans.feed import stored_matches, with_uuid
from vigil.sources.parted import day_of, merge_parts, read_parts

STORE_KEYS = ["name", "key", "window_start"]
STORE_COLUMNS = ["name", "key", "window_start", "window_end", "event_count", "uuids", "shortDesc", "desc", "esQuery"]
STORE_SCHEMA = ("name string, key string, window_start timestamp, window_end timestamp, event_count long, "
                "uuids array<string>, shortDesc string, `desc` string, esQuery string")


def brute_force_alerts(feed: DataFrame) -> DataFrame:
    """Brute-force alerts over a feed of messages, which is decoded once, in store column order."""
    return apply_rule(with_uuid(decode_events(feed)), rulebook.SSH_BRUTEFORCE, keep=stored_matches).select(*STORE_COLUMNS)


def merge_alerts(store_root: str, alerts: DataFrame) -> None:
    """Merge a run's alerts into the store on (name, key, window_start)."""
    merge_parts(alerts.select(*STORE_COLUMNS), store_root, STORE_KEYS, day_of("window_start"))


def read_store(spark: SparkSession, store_root: str) -> DataFrame:
    """The store as of its latest merge."""
    return read_parts(spark, store_root, STORE_SCHEMA)
