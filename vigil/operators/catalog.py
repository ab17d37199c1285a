"""The rule catalog: which version of each rule runs, and all rules in one pass.

The catalog holds several versions per rule. The highest version of a
``rule_name`` is the one that would run; it runs only when it is enabled
and its parameters make sense, otherwise the rule yields nothing and the
first failing check is reported.

Running many rules over a large feed must not decode and scan the feed once
per rule. All rules are evaluated in a single pass: each event is joined with
the rules it matches (see ``rule_index``) and counted once per rule, in its
pane. The windows then add up the counts of their panes, however much they overlap.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from vigil.functions.alerttext import search_query
from vigil.operators.rule_index import match_rules, rule_rows
from vigil.operators.rules import FeedRule
from vigil.operators.windows import WindowSpec, pane_start, window_starts

CATALOG_COLUMNS = ["rule_name", "version", "problem", "topic", "filter_field", "filter_values", "key_field",
                   "window_s", "slide_s", "threshold", "suppress", "gapped", "keyed"]


def parameter_problem() -> Column:
    """The first parameter of a catalog row that makes no sense, or NULL."""
    return (
        F.when(F.col("window_s") <= 0, F.lit("bad_window"))
        .when(F.col("slide_s").isNotNull() & (F.col("slide_s") <= 0), F.lit("bad_slide"))
        .when(F.col("threshold").isNull() | (F.col("threshold") < 0), F.lit("bad_threshold"))
        .when(F.coalesce(F.size("filter_values"), F.lit(0)) <= 0, F.lit("no_values"))
    )


def resolve_catalog(rules: DataFrame) -> DataFrame:
    """One row per rule_name: its highest version, why it cannot run (or NULL), effective slide."""
    newest = Window.partitionBy("rule_name").orderBy(F.col("version").desc())
    latest = rules.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1)
    problem = F.when(~F.col("enabled"), F.lit("disabled")).otherwise(parameter_problem())
    slide = F.coalesce(F.col("slide_s"), F.col("window_s"))
    return latest.select(
        "rule_name", "version", problem.alias("problem"), "topic", "filter_field", "filter_values",
        "key_field", "window_s", slide.alias("slide_s"), "threshold", "suppress",
        (slide > F.col("window_s")).alias("gapped"), F.col("key_field").isNotNull().alias("keyed"),
        "short_desc", "description",
    )


def runnable_rules(rules: DataFrame) -> list[FeedRule]:
    """The rules that would run, as ``FeedRule`` values.

    The catalog is configuration (a few rows per rule), so its resolved form
    is read on the driver to compile the rules into one plan.
    """
    rows = (resolve_catalog(rules).where(F.col("problem").isNull())
            .orderBy("rule_name").collect())
    return [compiled(r) for r in rows]


def compiled(r: Row) -> FeedRule:
    """The rule that a catalog row with sensible parameters describes."""
    return FeedRule(
        name=r["rule_name"], filter_field=r["filter_field"], filter_values=tuple(r["filter_values"]),
        window=WindowSpec(int(r["window_s"]), int(r["slide_s"] or r["window_s"])), threshold=int(r["threshold"]),
        key_field=r["key_field"], topic=r["topic"], short_desc=r["short_desc"], desc=r["description"],
        suppress=bool(r["suppress"]), version=r["version"],
    )


def usable_versions(rules: DataFrame) -> list[FeedRule]:
    """Every version of every rule with sensible parameters, disabled ones too."""
    rows = (rules.where(parameter_problem().isNull()).dropDuplicates(["rule_name", "version"])
            .orderBy("rule_name", "version").collect())
    return [compiled(r) for r in rows]


def version_pairs(rules: DataFrame) -> list[tuple[Row, Row]]:
    """Per rule, the catalog rows of its two newest versions with sensible parameters, the older first.

    Disabled versions count, so drafts can be compared. Rules with fewer than two such versions are left out.
    """
    newest = Window.partitionBy("rule_name").orderBy(F.col("version").desc())
    rows = (rules.where(parameter_problem().isNull()).dropDuplicates(["rule_name", "version"])
            .withColumn("_rank", F.row_number().over(newest)).where("_rank <= 2")
            .orderBy("rule_name", "version").collect())
    return [(old, new) for old, new in zip(rows, rows[1:]) if old["rule_name"] == new["rule_name"]]


def with_panes(matched: DataFrame, rules: list[FeedRule]) -> DataFrame:
    """Matched events with their rule's ``size_us, slide_us, threshold`` and ``pane``, see ``windows``."""
    sizes = rule_rows(matched.sparkSession, rules).select("rule_id", "size_us", "slide_us", "threshold")
    return matched.join(sizes, "rule_id").withColumn(
        "pane", pane_start(F.unix_micros("event_time"), F.col("size_us"), F.col("slide_us")))


def pane_windows(paned: DataFrame) -> DataFrame:
    """Every non-empty window: ``rule_id, key, start_us, size_us, threshold, event_count, panes``.

    An event is counted once, in its pane. Only the panes' counts are repeated for the windows that hold them.
    """
    rule = ["rule_id", "size_us", "slide_us", "threshold"]
    per_pane = paned.groupBy(*rule, "key", "pane").agg(F.count(F.lit(1)).alias("n"))
    starts = F.explode(window_starts(F.col("pane"), F.col("size_us"), F.col("slide_us"))).alias("start_us")
    return (per_pane.select(*rule, "key", "pane", "n", starts).groupBy("rule_id", "key", "start_us", "size_us", "threshold")
            .agg(F.sum("n").alias("event_count"), F.collect_list("pane").alias("panes")))


def fired_panes(paned: DataFrame) -> DataFrame:
    """One row per pane of each window over its rule's threshold: ``rule_id, key, pane, start_us``."""
    return (pane_windows(paned).where(F.col("event_count") > F.col("threshold"))
            .select("rule_id", "key", F.explode("panes").alias("pane"), "start_us"))


def window_counts(events: DataFrame, rules: list[FeedRule], carried: Sequence[str] = (),
                  extend: Callable[[DataFrame], DataFrame] = lambda matched: matched,
                  measures: dict[str, Column] | None = None) -> DataFrame:
    """Event count of every non-empty (rule, key, window): ``name, key, window_start, window_end, event_count``.

    ``measures`` are further aggregates of each window. They may use ``window_end``, the ``carried`` columns of
    ``events`` and what ``extend`` adds to the matched events, so with them events are repeated for each window.
    """
    paned = with_panes(extend(match_rules(events, rules, ["event_time", *carried])), rules)
    if measures:
        starts = F.explode(window_starts(F.col("pane"), F.col("size_us"), F.col("slide_us"))).alias("start_us")
        windows = (paned.select("*", starts).withColumn("window_end", F.timestamp_micros(F.col("start_us") + F.col("size_us")))
                   .groupBy("rule_id", "key", "start_us", "size_us")
                   .agg(F.count(F.lit(1)).alias("event_count"), *[m.alias(name) for name, m in measures.items()]))
    else:
        windows = pane_windows(paned)
    names = rule_rows(events.sparkSession, rules).select("rule_id", "name")
    return windows.join(names, "rule_id").select("name", "key", *_bounds(), "event_count", *(measures or {}))


def _bounds() -> list[Column]:
    return [F.timestamp_micros("start_us").alias("window_start"),
            F.timestamp_micros(F.col("start_us") + F.col("size_us")).alias("window_end")]


def catalog_alerts(events: DataFrame, rules: list[FeedRule], uuid_col: str = "uuid",
                   keep: Callable[[DataFrame], DataFrame] = lambda matched: matched) -> DataFrame:
    """Alerts of all rules in one pass over ``events`` (decoded, with a ``uuid`` text column).

    Returns ``name, key, window_start, window_end, event_count, uuids,
    shortDesc, desc, esQuery``; counts are taken first and evidence is
    collected only for windows that fire. Both steps read the matched events:
    ``keep`` may store them, so that the feed is decoded once only.
    """
    matched = keep(match_rules(events.withColumnRenamed(uuid_col, "uuid"), rules, ["event_time", "uuid"]))
    paned = with_panes(matched, rules).select("rule_id", "size_us", "slide_us", "threshold", "key", "pane", "event_time", "uuid")
    evidence = _joined(paned.select("rule_id", "key", "pane", "event_time", "uuid"), fired_panes(paned), ["rule_id", "key", "pane"])
    collected = evidence.groupBy("rule_id", "key", "start_us").agg(
        F.count(F.lit(1)).alias("event_count"), F.sort_array(F.collect_list(F.struct("event_time", "uuid"))).alias("_ev"))
    return (collected.join(rule_rows(events.sparkSession, rules), "rule_id")
            .select("name", "key", *_bounds(), "event_count", F.transform("_ev", lambda e: e["uuid"]).alias("uuids"),
                    "shortDesc", "desc")
            .withColumn("esQuery", search_query(F.col("uuids"), "null")))


def _joined(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """A join in which NULL keys are equal; the keys appear once."""
    right = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    found = left.join(right, [left[k].eqNullSafe(right[f"_{k}"]) for k in keys], how)
    return found.drop(*[f"_{k}" for k in keys])


def version_changes(events: DataFrame, pairs: list[tuple[FeedRule, FeedRule]], row_id: Sequence[str],
                    keep: Callable[[DataFrame], DataFrame] = lambda matched: matched) -> DataFrame:
    """Events that only one of two versions of a rule flags: ``name, added, event_time, uuid`` and ``row_id``.

    A version flags an event that lies in at least one of its windows over the threshold. Rows with
    equal ``row_id`` are copies and are judged alike; each gives a row. ``keep`` may store the matched events.
    """
    # Versions of one rule follow each other, the older at an even place.
    rules = [rule for pair in pairs for rule in pair]
    matched = keep(match_rules(events, rules, ["event_time", "uuid", *row_id]))
    paned = with_panes(matched, rules)
    flagged = _joined(paned, fired_panes(paned), ["rule_id", "key", "pane"], "left_semi").select("rule_id", *row_id).distinct()
    one_sided = (flagged.groupBy(F.floor(F.col("rule_id") / 2).alias("_pair"), *row_id)
                 .agg(F.min("rule_id").alias("rule_id"), F.count(F.lit(1)).alias("_sides"))
                 .where("_sides = 1").select("rule_id", *row_id))
    names = rule_rows(events.sparkSession, rules).select("rule_id", "name")
    return (matched.join(one_sided, ["rule_id", *row_id], "left_semi").join(names, "rule_id")
            .select("name", (F.col("rule_id") % 2 == 1).alias("added"), "event_time", "uuid", *row_id))
