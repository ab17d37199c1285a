"""Jobs over alerts and rule settings, against plain-Python versions over the same decoded rows."""

import json
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from vigil.functions.jsontext import field_key, field_text
from vigil.operators.catalog import runnable_rules, version_pairs, compiled
from vigil.plans import attackers, rule_tuning
from vigil.plans.feed import feed_events
from vigil.sources.tables import read_detection_rules
from vigil.streaming import alert_topic


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def events(spark, tables):
    """Every decoded event: its arrival, time, id, and the text and key of the fields that rules name."""
    rules = read_detection_rules(spark, tables).collect()
    names = sorted({r["filter_field"] for r in rules} | {r["key_field"] for r in rules if r["key_field"]} | {"user", "event_type", "src_ip"})
    micros = lambda c: F.unix_micros(c).alias(c)
    rows = feed_events(spark, tables).select(
        micros("broker_time"), "topic", "kafka_partition", "msg_offset", micros("event_time"), "uuid",
        F.array(*[field_text("payload", n) for n in names]).alias("texts"),
        F.array(*[field_key("payload", n) for n in names]).alias("keys")).collect()
    return [r.asDict() | {"text": dict(zip(names, r["texts"])), "key": dict(zip(names, r["keys"]))} for r in rows]


def windows_of(events, rule):
    """The events of each (key, window start) of a rule, in plain Python."""
    found = defaultdict(list)
    size, slide = rule.window.size_s * 10**6, rule.window.slide * 10**6
    for e in events:
        if e["text"][rule.filter_field] not in rule.filter_values or rule.topic not in (None, e["topic"]):
            continue
        key = e["key"][rule.key_field] if rule.key_field else None
        if rule.key_field and key is None:
            continue
        for k in range((e["event_time"] - size) // slide + 1, e["event_time"] // slide + 1):
            found[key, k * slide].append(e)
    return found


def test_watermark_delays(spark, tables, events):
    arrival = lambda e: (e["broker_time"], e["topic"], e["kafka_partition"], e["msg_offset"])
    latest = defaultdict(int)
    for e in events:
        latest[arrival(e)] = max(latest.get(arrival(e), e["event_time"]), e["event_time"])
    seen, high = {}, None
    for place in sorted(latest):
        seen[place] = high
        high = latest[place] if high is None else max(high, latest[place])
    expected = {}
    for rule in runnable_rules(read_detection_rules(spark, tables)):
        fired = {w: es for w, es in windows_of(events, rule).items() if len(es) > rule.threshold}
        for delay in (0, 10, 60, 600, 3600, 86400):
            kept = trimmed = 0
            for (_, start), es in fired.items():
                end = start + rule.window.size_s * 10**6
                n = sum(seen[arrival(e)] is None or seen[arrival(e)] - delay * 10**6 < end for e in es)
                kept, trimmed = kept + (n > rule.threshold), trimmed + (rule.threshold < n < len(es))
            expected[rule.name, delay] = (len(fired), kept, trimmed, len(fired) - kept)
    found = rule_tuning.watermark_delay_backtest(spark, tables).collect()
    assert {(r["rule_name"], r["delay_s"]): tuple(r)[2:] for r in found} == expected and len(found) == len(expected)


def test_version_changes(spark, tables, events):
    expected = Counter()
    for old, new in version_pairs(read_detection_rules(spark, tables)):
        old_flags, new_flags = ({id(e) for es in windows_of(events, r).values() if len(es) > r.threshold for e in es}
                                for r in (compiled(old), compiled(new)))
        for e in events:
            if (id(e) in old_flags) != (id(e) in new_flags):
                expected[old["rule_name"], old["version"], new["version"], "added" if id(e) in new_flags else "removed",
                         e["topic"], e["kafka_partition"], e["msg_offset"], e["event_time"], e["uuid"]] += 1
    found = rule_tuning.rule_version_diff(spark, tables).withColumn("event_time", F.unix_micros("event_time")).collect()
    assert Counter(map(tuple, found)) == expected


def test_logins_after_bursts(spark, tables, events):
    failures, expected = defaultdict(list), Counter()
    for e in events:
        if e["text"]["event_type"] == "login_failed":
            failures[e["key"]["src_ip"]].append((e["event_time"], e["uuid"] is not None, e["uuid"]))
    for e in events:
        key, t = e["key"]["src_ip"], e["event_time"]
        if e["text"]["event_type"] == "login_ok" and key is not None:
            before = sorted((f for f in failures[key] if t - 600 * 10**6 <= f[0] < t), key=lambda f: (f[0], f[1], f[2] or ""))
            if len(before) > 8:
                expected[key, t, e["uuid"], e["text"]["user"], len(before), (*[f[2] for f in before], e["uuid"])] += 1
    found = attackers.login_after_burst_alerts(spark, tables).withColumn("login_time", F.unix_micros("login_time")).collect()
    assert Counter((*tuple(r)[:5], tuple(r["uuids"])) for r in found) == expected
    assert all(r["esQuery"].startswith('uuid: ("') for r in found)


def test_publishing_goes_on_after_a_stop(spark, scratch):
    schema = "uuids array<string>, name string, shortDesc string, desc string, esQuery string"
    for k in range(2):
        spark.createDataFrame([([str(k)], "n", None, "d", None)] * 2, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/alerts")
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/alerts")
        alert_topic.publish_alerts(stream, f"{scratch}/out")
        assert spark.read.parquet(f"{scratch}/out/messages").count() == 2 * (k + 1)
