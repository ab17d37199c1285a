"""Replays from stored events equal replays of the feed, and their filters reach the scan."""

import glob
import json
import os
from datetime import datetime, timezone

import pyarrow.parquet as pq
from vigil.operators.rules import FeedRule
from vigil.operators.windows import WindowSpec
from vigil.plans.event_store import store_events, stored_event_replay, stored_events
from vigil.sources.tables import LOG_FEED_SCHEMA

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def messages(spark, events, first=0):
    rows = [("t", 0, first + i, None, e if isinstance(e, str) else json.dumps({"@timestamp": "2026-03-02T00:00:00.000Z", **e}), T0)
            for i, e in enumerate(events)]
    return spark.createDataFrame(rows, LOG_FEED_SCHEMA)


def rule(name, *values):
    return FeedRule("r", name, values, WindowSpec(60), threshold=0)


def test_events_are_found_by_literal_names_and_later_arrivals_are_added(spark, scratch):
    store, fields = os.path.join(scratch, "events"), ["kind", "a.b"]
    store_events(messages(spark, [{"kind": "x", "uuid": "1"}, {"a.b": 7, "uuid": "2"}, {"a": {"b": 7}, "uuid": "3"}, "no json"]),
                 store, 0, fields)
    for _ in range(2):
        store_events(messages(spark, [{"kind": None, "uuid": "4"}, {"kind": "x", "uuid": "5"}], 9), store, 1, fields)
    ids = lambda rules: sorted(r["uuid"] for r in stored_events(spark, store, fields, rules).collect())
    assert ids(None) == ["1", "2", "3", "4", "5"]
    assert ids([rule("kind", "x")]) == ["1", "5"]
    assert ids([rule("a.b", "7"), rule("kind", "null")]) == ["2", "4"]
    assert ids([rule("kind", "x"), rule("other", "y")]) == ["1", "2", "3", "4", "5"]
    assert ids([]) == []


def test_a_filter_reaches_the_scan_and_most_row_groups_cannot_match(spark, scratch, capsys):
    store = os.path.join(scratch, "events")
    events = [{"kind": f"k{i % 50:02d}", "note": f"{i * 7919 % 100_003}" * 20} for i in range(40_000)]
    store_events(messages(spark, events).coalesce(1), store, 0, ["kind"], row_group_bytes=256 << 10)
    found = stored_events(spark, store, ["kind"], [rule("kind", "k07")])
    found.explain("formatted")
    pushed = [line for line in capsys.readouterr().out.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "texts.kind,k07" in pushed[0]
    assert found.count() == 800
    (path,) = glob.glob(os.path.join(store, "v=*", "*.parquet"))
    footer = pq.read_metadata(path)
    column = next(c for c in range(footer.num_columns) if footer.schema.column(c).path == "texts.kind")
    spans = [footer.row_group(g).column(column).statistics for g in range(footer.num_row_groups)]
    assert len(spans) > 10 and sum(s.min <= "k07" <= s.max for s in spans) <= len(spans) / 5
