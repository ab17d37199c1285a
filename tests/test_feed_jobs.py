"""Jobs that read the log feed, against a plain-Python reading of the same messages."""

import json
import math
import os
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from vigil.plans import  profiles

EPOCH = datetime(1970, 1, 1)
STAMP = re.compile(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z")


def naive(moment):
    return moment if moment is None else moment.replace(tzinfo=None)


def instant(value):
    """The time of a well-formed ``@timestamp``, else None."""
    if not isinstance(value, str) or not STAMP.fullmatch(value):
        return None
    try:
        return datetime.strptime(value, "%Y-%m-%dT%H:%M:%S.%fZ")
    except ValueError:
        return None


def text(event, name):
    if name not in event:
        return None
    value = event[name]
    if isinstance(value, str):
        return value
    return "" if isinstance(value, (dict, list)) else json.dumps(value)


def read(row):
    row = SimpleNamespace(**row, event=None, reason=None, time=None, ts=None)
    row.broker_time = naive(row.broker_time)
    row.place = (row.topic, row.kafka_partition, row.msg_offset)
    try:
        value = json.loads(row.msg_value or "")
    except ValueError:
        row.reason = "malformed_json"
        return row
    if not isinstance(value, dict):
        row.reason = "not_an_object"
    elif "@timestamp" not in value:
        row.reason = "missing_timestamp"
    else:
        row.event, row.ts = value, instant(value["@timestamp"])
        row.time = row.ts or EPOCH
    return row


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed(request, data_root):
    folder = os.path.join(data_root, request.param)
    rows = [read(r) for r in pq.read_table(os.path.join(folder, "log_feed.parquet")).to_pylist()]
    return SimpleNamespace(folder=folder, rows=rows, events=[r for r in rows if r.event is not None])


def same(table, expected, *columns):
    """The rows of ``table`` and the expected tuples are equal as multisets."""
    found = Counter(tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in table.select(*columns).collect())
    expected = Counter(expected)
    assert found == expected, (list((found - expected).items())[:3], list((expected - found).items())[:3])


def test_senders(spark, feed):
    lags, sent, totals = defaultdict(list), Counter(), Counter()
    for r in feed.events:
        if r.ts and text(r.event, "host") is not None:
            lags[text(r.event, "host")].append((r.broker_time - r.ts).total_seconds())
    same(profiles.clock_skew_senders(spark, feed.folder),
         [(h, len(x), sum(v > 10 for v in x), sum(v < -60 for v in x)) for h, x in lags.items()], "host", "events", "late", "ahead")
    for r in feed.rows:
        sent[r.broker_time and r.broker_time.date(), r.msg_key] += 1
        totals[r.broker_time and r.broker_time.date()] += 1
    same(profiles.approx_heavy_senders(spark, feed.folder),
         [(day, key, n, totals[day]) for (day, key), n in sent.items() if key is not None and day and 100 * n >= totals[day]],
         "day", "msg_key", "count_est", "total")


def test_hosts(spark, feed):
    spellings, pairs, hourly = defaultdict(Counter), defaultdict(list), defaultdict(Counter)
    for r in feed.events:
        host, kind = text(r.event, "host"), text(r.event, "event_type")
        if isinstance(r.event.get("host"), str):
            spellings[host.strip().lower()][host] += 1
        if r.ts and host is not None:
            hourly[host][r.ts.replace(minute=0, second=0, microsecond=0)] += 1
            if kind is not None:
                pairs[host, kind].append(r.ts)
    same(profiles.host_variant_report(spark, feed.folder),
         [(h, tuple(sorted(c)), sum(c.values())) for h, c in spellings.items() if len(c) > 1], "host_normal", "variants", "events")
    same(profiles.first_seen_event_types(spark, feed.folder),
         [(*p, min(t), len(t)) for p, t in pairs.items() if min(t) >= datetime(2026, 3, 3)],
         "host", "event_type", "first_seen", "events")
    expected = []
    for host, hours in hourly.items():
        mean = sum(hours.values()) / len(hours)
        spread = math.sqrt(sum((n - mean) ** 2 for n in hours.values()) / len(hours))
        expected += [(host, hour, n) for hour, n in hours.items() if n > mean + 3 * spread and n >= 10]
    same(profiles.baseline_rate_alerts(spark, feed.folder), expected, "host", "hour_start", "events")


def rule_windows(feed, rule):
    """Events of each non-empty window of a rule, by key text and window start."""
    size, slide, found = timedelta(seconds=rule.window.size_s), timedelta(seconds=rule.window.slide), Counter()
    for r in matching(feed, rule):
        if rule.key_field and rule.key_field not in r.event:
            continue
        key = json.dumps(r.event[rule.key_field], separators=(",", ":"), ensure_ascii=False) if rule.key_field else None
        start = EPOCH + (r.time - EPOCH) // slide * slide
        while start + size > r.time:
            found[key, start] += 1
            start -= slide
    return found


def matching(feed, rule):
    return [r for r in feed.events if text(r.event, rule.filter_field) in rule.filter_values and rule.topic in (None, r.topic)]
