"""Detection rules over schemaless events.

A rule keeps the events whose field text is one of a list of values, counts
them in event-time windows (overall or per key) and raises an alert for
every window holding more than ``threshold`` of them. A rule is an ordinary
``DataFrame -> DataFrame`` function, so it runs unchanged on a replayed
table and on a watermarked stream, and several rules combine with
``unionByName``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field as dc_field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.jsontext import field, key_of, text_of
from vigil.operators.alerts import AlertText, create_alerts
from vigil.operators.windows import WindowSpec, collect_windows


@dataclass(frozen=True)
class FeedRule:
    """One threshold rule on decoded feed events (``payload`` VARIANT, ``event_time``)."""

    name: str
    filter_field: str
    filter_values: tuple[str, ...]
    window: WindowSpec
    threshold: int
    key_field: str | None = None
    topic: str | None = None
    short_desc: str | None = None
    desc: str | None = None
    suppress: bool = False
    version: int | None = None
    extra: dict = dc_field(default_factory=dict, compare=False, hash=False)

    @property
    def text(self) -> AlertText:
        return AlertText(self.name, self.short_desc, self.desc)


def filter_in(events: DataFrame, field_name: str, values: tuple[str, ...] | list[str],
              payload: str = "payload") -> DataFrame:
    """Events whose field text is one of ``values`` (exact, case-sensitive).

    An empty list keeps nothing; an event without the field never matches.
    """
    return events.where(matches(field_name, values, payload))


def filter_equals(events: DataFrame, field_name: str, value: str, payload: str = "payload") -> DataFrame:
    """Events whose field text equals ``value``."""
    return filter_in(events, field_name, [value], payload)


def matches(field_name: str, values: tuple[str, ...] | list[str], payload: str = "payload") -> Column:
    """Condition: the text of ``field_name`` is in ``values``."""
    if not values:
        return F.lit(False)
    return F.coalesce(text_of(field(payload, field_name)).isin(*values), F.lit(False))


def rule_condition(rule: FeedRule, payload: str = "payload") -> Column:
    """Condition selecting a rule's events: topic (when set) and field values."""
    cond = matches(rule.filter_field, rule.filter_values, payload)
    if rule.topic is not None:
        cond = (F.col("topic") == F.lit(rule.topic)) & cond
    return cond


def rule_windows(events: DataFrame, rule: FeedRule, threshold: int | None = None, uuid_col: str = "uuid",
                 keep: Callable[[DataFrame], DataFrame] = lambda matched: matched) -> DataFrame:
    """Fired windows of a rule with (event_time, uuid) evidence.

    Counting and collecting both read the matched events: ``keep`` may store them, so that the feed is decoded once only.
    """
    keys = [key_of(field("payload", rule.key_field)).alias("key")] if rule.key_field else []
    matched = events.where(rule_condition(rule)).select("event_time", F.col(uuid_col).alias("uuid"), *keys)
    return collect_windows(
        keep(matched),
        time_col="event_time",
        spec=rule.window,
        evidence=[F.col("event_time"), F.col("uuid")],
        key=F.col("key") if keys else None,
        threshold=rule.threshold if threshold is None else threshold,
    )


def apply_rule(events: DataFrame, rule: FeedRule, keyed_output: bool | None = None,
               keep: Callable[[DataFrame], DataFrame] = lambda matched: matched) -> DataFrame:
    """Alerts of one rule on decoded events that carry a ``uuid`` text column; ``keep`` is as in ``rule_windows``."""
    keyed = rule.key_field is not None
    alerts = create_alerts(rule_windows(events, rule, keep=keep), rule.text, keyed=keyed)
    if keyed_output and not keyed:
        alerts = alerts.withColumn("key", F.lit(None).cast("string"))
    return alerts


def apply_rules(events: DataFrame, rules: list[FeedRule]) -> DataFrame:
    """Alerts of several rules as one table (``name`` first, NULL key for unkeyed rules)."""
    parts = [
        apply_rule(events, r, keyed_output=True).select(
            "name", "key", "window_start", "window_end", "event_count", "uuids", "shortDesc", "desc", "esQuery")
        for r in rules
    ]
    if not parts:
        raise ValueError("no rules to apply")
    return reduce(DataFrame.unionByName, parts)
