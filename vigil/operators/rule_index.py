"""Which rules an event matches, looked up in an index instead of tested rule by rule.

The index holds one row per rule and value: the field it reads, the text it wants
and the rule. An event's fields are turned into (name, text) rows and joined with it,
so one pass over the feed serves any number of rules, and the rules are data: a
stream may go on with other rules after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.jsontext import field, key_of, text_of
from vigil.operators.rules import FeedRule

#: The index goes to every task if it has at most this many rows (a few hundred bytes each); else it is shuffled.
BROADCAST_ROWS = 200_000
#: Up to so many fields are looked up in an event one by one; for more, it is taken apart into all its fields.
FEW_FIELDS = 16

INDEX_COLUMNS = "_name string, _value string, _topic string, _key_name string, rule_id int"
RULE_COLUMNS = ("rule_id int, name string, version int, size_us long, slide_us long, threshold long, "
                "shortDesc string, desc string")


def rule_rows(spark: SparkSession, rules: list[FeedRule]) -> DataFrame:
    """The rules as a small table; ``rule_id`` is a rule's place in the list."""
    rows = [(i, r.name, r.version, r.window.size_s * 1_000_000, r.window.slide * 1_000_000, r.threshold, r.short_desc, r.desc)
            for i, r in enumerate(rules)]
    return _sent(spark.createDataFrame(rows, RULE_COLUMNS), len(rows))


def match_rules(events: DataFrame, rules: list[FeedRule], carried: list[str]) -> DataFrame:
    """One row per event and matching rule: ``rule_id, key`` and the ``carried`` columns of ``events``.

    ``events`` are decoded and carry ``topic`` and ``payload``. Keyed rules skip events without the key field;
    other rules have a NULL key.
    """
    rows = [(r.filter_field, value, r.topic, r.key_field, i) for i, r in enumerate(rules) for value in dict.fromkeys(r.filter_values)]
    index = _sent(events.sparkSession.createDataFrame(rows, INDEX_COLUMNS), len(rows))
    names = sorted({r.filter_field for r in rules})
    keys = sorted({r.key_field for r in rules if r.key_field})
    fields = F.try_variant_get("payload", "$", "map<string,variant>")
    read = events.select(*carried, F.col("topic").alias("_from"), "payload")
    if names and _few(names):
        found = read.select("*", F.inline(F.array(*[F.struct(F.lit(n).alias("_name"), field("payload", n).alias("_field")) for n in names])))
    else:
        found = read.select("*", F.explode(fields).alias("_name", "_field")).where(F.col("_name").isin(names))
    if _few(keys):
        key = F.coalesce(F.lit(None).cast("variant"), *[F.when(F.col("_key_name") == k, field("payload", k)) for k in keys])
    else:
        key = F.try_element_at(fields, F.col("_key_name"))
    # Texts and keys are one-element generators: filters on their results cannot cross these and compute them again.
    return (found.select(*carried, "_from", "payload", "_name", F.explode(F.array(text_of(F.col("_field")))).alias("_value"))
            .join(index, ["_name", "_value"])
            .where(F.col("_topic").isNull() | (F.col("_topic") == F.col("_from")))
            .select("rule_id", "_key_name", *carried, F.explode(F.array(key)).alias("_key"))
            .where(F.col("_key_name").isNull() | F.col("_key").isNotNull())
            .select("rule_id", key_of(F.col("_key")).alias("key"), *carried))


def _few(names: list[str]) -> bool:
    return len(names) <= FEW_FIELDS and not any('"' in n for n in names)


def _sent(table: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(table) if rows <= BROADCAST_ROWS else table
