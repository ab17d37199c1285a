"""Nightly updates, verdict backtests and silent senders against plain loops, on made-up tables."""

import json
import os
import random
from collections import Counter
from datetime import date, datetime, timedelta, timezone

import pytest

from vigil.plans import nightly, rule_tuning, senders
from vigil.sources.tables import ALERT_TRIAGE_SCHEMA, DETECTION_RULES_SCHEMA, LOG_FEED_SCHEMA

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def at(seconds):
    return T0 + timedelta(seconds=seconds)


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def catalog_row(name, version, values, key, size, slide, threshold, enabled=True):
    row = dict(rule_name=name, version=version, updated_at=T0, enabled=enabled, topic=None, filter_field="kind",
               filter_values=values, key_field=key, window_s=size, slide_s=slide, threshold=threshold, suppress=False,
               short_desc=None, description=name)
    return tuple(row[f.name] for f in DETECTION_RULES_SCHEMA.fields)


RULES = [("wide", 1, ["a"], None, 100_000, 50_000, 5), ("hosts", 1, ["a", "b"], "host", 600, None, 0),
         ("hosts", 2, ["a"], "host", 7200, 1800, 1)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng, folder = random.Random(8), str(tmp_path_factory.mktemp("tables"))
    events = []
    for i in range(500):
        happened = rng.randint(0, 4 * 86_400)
        arrived = happened + (rng.randint(0, 200_000) if rng.random() < 0.2 else 1)
        events.append((arrived, happened, rng.choice("aabc"), rng.choice(["x", "x", "y", 5, None])))
    stamp = lambda s: at(s).strftime("%Y-%m-%dT%H:%M:%S.000Z")
    rows = [("t", 0, i, rng.choice(["k", "l", None]), json.dumps({"@timestamp": stamp(h), "uuid": str(i), "kind": k, "host": host}), at(a))
            for i, (a, h, k, host) in enumerate(events)]
    write(spark, folder, "log_feed", rows, LOG_FEED_SCHEMA)
    write(spark, folder, "detection_rules", [catalog_row(*r) for r in RULES] + [catalog_row("off", 1, ["a"], None, 0, None, 1)],
          DETECTION_RULES_SCHEMA)
    reviews = [(i, rng.choice(["wide", "hosts"]), rng.choice(["x", "y", "5", None]), at(rng.randint(0, 8) * 43_200),
                rng.choice(["true_positive", "false_positive", "benign", None]), "someone", at(i), None) for i in range(60)]
    write(spark, folder, "alert_triage", reviews, ALERT_TRIAGE_SCHEMA)
    return folder, events, rows, reviews


def windows(events, rule):
    _, _, values, key, size, slide, _ = rule
    slide, base, found = slide or size, int(T0.timestamp()), Counter()
    for _, happened, kind, host in events:
        if kind in values:
            t = base + happened
            for start in range(t // slide * slide, t - size, -slide):
                found[json.dumps(host) if key else None, start - base] += 1
    return found


def test_nightly_updates_tell_what_changed(spark, tables):
    folder, events, _, _ = tables
    expected, before = [], {}
    for day in range(8):
        seen = [e for e in events if e[0] < (day + 1) * 86_400]
        if len(seen) == len([e for e in events if e[0] < day * 86_400]):
            continue
        for rule in (RULES[0], RULES[2]):
            for (key, start), n in windows(seen, rule).items():
                old = before.get((rule[0], key, start), 0)
                if n > rule[6] and n > old:
                    expected.append((date(2026, 3, 2 + day), rule[0], key, start, "grown" if old > rule[6] else "new", n, n - old))
                before[rule[0], key, start] = n
    found = nightly.nightly_alert_updates(spark, folder).collect()
    base = T0.timestamp()
    assert sorted(((r["run_date"], r["name"], r["key"], int(r["window_start"].timestamp() - base), r["change"], r["event_count"],
                    r["added_events"]) for r in found), key=str) == sorted(expected, key=str)
    assert {r["change"] for r in found} == {"new", "grown"}


def test_versions_are_measured_by_verdicts(spark, tables):
    folder, events, _, reviews = tables
    standing = {}
    for _, name, key, start, verdict, *_ in reviews:
        standing[name, key, (start - T0).total_seconds()] = verdict
    for r in rule_tuning.rule_verdict_backtest(spark, folder).collect():
        rule = next(x for x in RULES if x[:2] == (r["rule_name"], r["version"]))
        fired = [w for w, n in windows(events, rule).items() if n > rule[6]]
        raised = Counter()
        for (name, key, start), verdict in standing.items():
            if name == rule[0] and verdict:
                wanted = None if key is None else json.dumps(key)
                hit = any(k == wanted and s < start + rule[4] and s + rule[4] > start for k, s in fired)
                raised[verdict == "true_positive", hit] += 1
        hits, alarms = raised[True, True], raised[False, True]
        assert (r["alerts"], r["attacks"], r["attacks_raised"], r["false_alarms"], r["false_alarms_raised"]) == (
            len(fired), hits + raised[True, False], hits, alarms + raised[False, False], alarms)
        assert r["precision"] == (hits / (hits + alarms) if hits + alarms else None)
        assert r["recall"] == (hits / r["attacks"] if r["attacks"] else None)
    assert rule_tuning.rule_verdict_backtest(spark, folder).count() == 3


def test_record_silences_of_senders(spark, tables):
    folder, _, rows, _ = tables
    expected, end = [], max(r[5] for r in rows)
    for sender in "kl":
        times = sorted({r[5] for r in rows if r[3] == sender})
        longest = timedelta(0)
        for now, following in zip(times, [*times[1:], None]):
            silence = (following or end) - now
            if now >= times[0] + timedelta(days=1) and silence > longest:
                expected.append((sender, now, following, silence.total_seconds(), longest.total_seconds()))
            longest = max(longest, silence)
    found = senders.silent_sender_alerts(spark, folder).collect()
    utc = lambda t: t and t.astimezone(timezone.utc)
    assert sorted((r["sender"], utc(r["silent_since"]), utc(r["resumed_at"]), r["silence_s"], r["longest_before_s"]) for r in found) == sorted(expected)
    assert expected
