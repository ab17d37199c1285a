"""The rule index and panes against plain loops, and streams whose rules change between runs. All rows are made up."""

import json
import os
import random
from datetime import datetime, timezone

from pyspark.sql import functions as F

from vigil.operators import rule_index
from vigil.operators.catalog import catalog_alerts, window_counts
from vigil.operators.rule_index import match_rules
from vigil.operators.rules import FeedRule
from vigil.operators.windows import WindowSpec, pane_start, window_starts
from vigil.plans.feed import with_uuid
from vigil.operators.decode import decode_events
from vigil.sources.tables import LOG_FEED_SCHEMA
from vigil.streaming import jobs
from vigil.streaming.feeds import file_stream

SPECS = [(60, 60), (60, 20), (50, 20), (30, 60), (10, 7), (7, 10), (600, 60)]


def starts_of(t, size, slide):
    return [k * slide for k in range((t - size) // slide, t // slide + 1) if k * slide <= t < k * slide + size]


def message(at, **fields):
    stamp = datetime.fromtimestamp(at, timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.000Z")
    return json.dumps({"@timestamp": stamp, **fields})


def feed_rows(messages, topic="t", first=0):
    return [(topic, 0, first + i, None, m, datetime.fromtimestamp(i, timezone.utc)) for i, m in enumerate(messages)]


def test_times_of_one_pane_lie_in_the_same_windows(spark):
    rows = [(t, size, slide) for size, slide in SPECS for t in range(-50, 200)]
    found = spark.createDataFrame(rows, "t long, size long, slide long").select(
        "t", "size", "slide", pane_start(F.col("t"), F.col("size"), F.col("slide")).alias("pane"),
        window_starts(F.col("t"), F.col("size"), F.col("slide")).alias("starts")).collect()
    panes = {}
    for r in found:
        assert r["starts"] == starts_of(r["t"], r["size"], r["slide"])
        assert panes.setdefault((r["size"], r["slide"], r["pane"]), r["starts"]) == r["starts"] and r["pane"] <= r["t"]
    assert len({p for p in panes if p[:2] == (600, 60)}) <= 6


def test_thousands_of_rules_in_one_pass(spark):
    rng = random.Random(2)
    value = lambda: rng.choice(["a", "b", 1, 1.5, None, True, "1", [2]]) if rng.random() < 0.2 else f"v{rng.randint(0, 800)}"
    events = [(rng.choice("xy"), rng.randint(0, 900), {f"f{k}": value() for k in rng.sample(range(12), 4)}) for _ in range(600)]
    text = lambda v: v if isinstance(v, str) else "" if isinstance(v, list) else json.dumps(v)
    rules = []
    for i in range(5000):
        size, slide = rng.choice(SPECS)
        values = tuple(rng.choice(["a", "b", "1", "1.5", "null", "true", "", f"v{rng.randint(0, 800)}"]) for _ in range(3))
        rules.append(FeedRule(f"r{i}", f"f{rng.randint(0, 13)}", values, WindowSpec(size, slide), rng.randint(0, 3),
                              key_field=rng.choice([None, "f1", "f2"]), topic=rng.choice([None, "x"])))
    rows = [(t, 0, i, None, message(at, uuid=str(i), **fields), datetime.fromtimestamp(0, timezone.utc))
            for i, (t, at, fields) in enumerate(events)]
    decoded = with_uuid(decode_events(spark.createDataFrame(rows, LOG_FEED_SCHEMA)))

    expected = {}
    for r in rules:
        for i, (topic, at, fields) in enumerate(events):
            if (r.topic in (None, topic) and r.filter_field in fields and text(fields[r.filter_field]) in r.filter_values
                    and (r.key_field is None or r.key_field in fields)):
                key = None if r.key_field is None else json.dumps(fields[r.key_field], separators=(",", ":"))
                for start in starts_of(at, r.window.size_s, r.window.slide):
                    expected.setdefault((r.name, key, start), []).append((at, str(i)))
    counts = window_counts(decoded, rules)
    assert {(r["name"], r["key"], int(r["window_start"].timestamp())): r["event_count"] for r in counts.collect()} == {
        k: len(v) for k, v in expected.items()}
    limits = {r.name: r.threshold for r in rules}
    alerts = {(r["name"], r["key"], int(r["window_start"].timestamp())): r["uuids"] for r in catalog_alerts(decoded, rules).collect()}
    assert alerts == {k: [u for _, u in sorted(v)] for k, v in expected.items() if len(v) > limits[k[0]]}


def test_rules_change_between_runs_of_a_stream(spark, scratch):
    """Three runs on one checkpoint: a rule is added, one is replaced and one stops while its window is open."""
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    rule = lambda name, version, kind, size, n: FeedRule(name, "kind", (kind,), WindowSpec(size), n, version=version, desc=f"{name}{version}")
    runs = [
        ([(61, "a"), (62, "b"), (63, "a")], [rule("stays", 1, "a", 100, 2), rule("stops", 1, "b", 100, 0), rule("changes", 1, "a", 100, 1)]),
        ([(70, "a"), (71, "b"), (72, "c")], [rule("stays", 1, "a", 100, 2), rule("new", 1, "c", 30, 0), rule("changes", 2, "a", 50, 0)]),
        ([(9000, "z"), (9001, "z")], [rule("new", 1, "c", 30, 0)]),
    ]
    for k, (events, rules) in enumerate(runs):
        for i, (at, kind) in enumerate(events):
            rows = feed_rows([message(at, uuid=f"{kind}{at}", kind=kind)], first=10 * k + i)
            spark.createDataFrame(rows, LOG_FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"part={k}{i}"))
        jobs.run_rule_alerts(file_stream(spark, landing, LOG_FEED_SCHEMA), rules, out)
    found = {(r["name"], r["version"], int(r["window_start"].timestamp())): (r["uuids"], r["desc"])
             for r in spark.read.parquet(os.path.join(out, "alerts")).collect()}
    assert found == {("stays", 1, 0): (["a61", "a63", "a70"], "stays1"), ("stops", 1, 0): (["b62"], "stops1"),
                     ("changes", 1, 0): (["a61", "a63"], "changes1"), ("changes", 2, 50): (["a70"], "changes2"),
                     ("new", 1, 60): (["c72"], "new1")}


def test_clocks_that_run_fast_do_not_close_windows(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    rule = FeedRule("r", "kind", ("a",), WindowSpec(60), 1)
    for i, (arrived, at) in enumerate([(61, 61), (62, 90_000), (63, 63), (64, 64), (9000, 9000), (9001, 9001)]):
        rows = [("t", 0, i, None, message(at, uuid=str(i), kind="a" if i < 4 else "z"), datetime.fromtimestamp(arrived, timezone.utc))]
        spark.createDataFrame(rows, LOG_FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"part={i}"))
    jobs.run_rule_alerts(file_stream(spark, landing, LOG_FEED_SCHEMA), [rule], out, cap_at_arrival=True)
    assert [r["uuids"] for r in spark.read.parquet(os.path.join(out, "alerts")).collect()] == [["0", "1", "2", "3"]]


def key_rules():
    return [FeedRule(name=f"r{i}", filter_field="kind", filter_values=("a",), key_field=k, window=WindowSpec(60), threshold=1)
            for i, k in enumerate(["host", "ip", None])]


def test_joining_with_the_index_computes_no_keys(spark):
    feed = spark.createDataFrame(feed_rows([message(1, kind="a", host="h")]), LOG_FEED_SCHEMA)
    plan = match_rules(decode_events(feed), key_rules(), ["event_time"])._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join Inner" in line]
    assert len(joins) == 1 and "schemaOfVariant" not in joins[0]


def test_few_and_many_fields_match_alike(spark, monkeypatch):
    values = [{"kind": "a", "host": "h", "ip": 1}, {"kind": "a", "ip": None}, {"kind": "b", "host": "h"}, {"host": "h"}, {"kind": "a", "host": 1.5}]
    feed = spark.createDataFrame(feed_rows([message(i, **v) for i, v in enumerate(values)]), LOG_FEED_SCHEMA)
    found = []
    for few in (16, 0):
        monkeypatch.setattr(rule_index, "FEW_FIELDS", few)
        rows = match_rules(decode_events(feed), key_rules(), ["msg_offset"]).collect()
        found.append(sorted((r["rule_id"], r["msg_offset"], r["key"]) for r in rows))
    assert found[0] == found[1] == [(0, 0, '"h"'), (0, 4, "1.5"), (1, 0, "1"), (1, 1, "null"), (2, 0, None), (2, 1, None), (2, 4, None)]
