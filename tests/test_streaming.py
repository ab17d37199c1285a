"""Streaming rules on small made-up feeds: the watermark follows all traffic, restarts resume."""

import json
import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from vigil.operators.rules import FeedRule
from vigil.operators.windows import WindowSpec
from vigil.sources.snapshots import read_log, write_version
from vigil.sources.tables import LOG_FEED_SCHEMA
from vigil.streaming import jobs
from vigil.streaming.feeds import file_stream

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
ERRORS = FeedRule("errors", "type", ("error",), WindowSpec(60), threshold=1, short_desc="s", desc="d")


def _msg(uuid, second, kind):
    ts = (T0 + timedelta(seconds=second)).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"
    return json.dumps({"@timestamp": ts, "uuid": uuid, "type": kind})


def _land(spark, folder, batch_no, events):
    """Write one micro-batch of made-up feed messages as its own file."""
    rows = [("app-logs", 0, batch_no * 100 + i, None, _msg(u, s, k), T0 + timedelta(seconds=s))
            for i, (u, s, k) in enumerate(events)]
    spark.createDataFrame(rows, LOG_FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"b={batch_no:03d}"))


def _alerts(spark, out):
    path = os.path.join(out, "alerts")
    if not os.path.exists(path):
        return []
    return sorted((int((r["window_start"] - T0.replace(tzinfo=None)).total_seconds()), " ".join(r["uuids"]))
                  for r in spark.read.parquet(path).collect())


def test_unrelated_traffic_closes_the_window(spark, scratch):
    landing, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    _land(spark, landing, 0, [("a", 61, "error"), ("b", 62, "error")])
    _land(spark, landing, 1, [("x", 500, "ok")])
    _land(spark, landing, 2, [("y", 600, "ok")])
    jobs.run_rule_alerts(file_stream(spark, landing), [ERRORS], out)
    assert _alerts(spark, out) == [(60, "a b")]


def test_restart_neither_loses_nor_repeats(spark, scratch):
    landing, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    rule = FeedRule("errors", "type", ("error",), WindowSpec(60), threshold=0)
    _land(spark, landing, 0, [("a", 61, "error")])
    jobs.run_rule_alerts(file_stream(spark, landing), [rule], out)
    assert _alerts(spark, out) == []
    _land(spark, landing, 1, [("b", 130, "error"), ("x", 140, "ok")])
    jobs.run_rule_alerts(file_stream(spark, landing), [rule], out)
    assert _alerts(spark, out) == [(60, "a")]
    _land(spark, landing, 2, [("y", 900, "ok")])
    jobs.run_rule_alerts(file_stream(spark, landing), [rule], out)
    assert _alerts(spark, out) == [(60, "a"), (120, "b")]


def test_quiet_rule_does_not_hold_back_others(spark, scratch):
    landing, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    quiet = FeedRule("never", "type", ("nothing",), WindowSpec(60), threshold=0)
    _land(spark, landing, 0, [("a", 61, "error"), ("b", 62, "error")])
    _land(spark, landing, 1, [("x", 500, "ok")])
    _land(spark, landing, 2, [("y", 600, "ok")])
    jobs.run_rule_alerts(file_stream(spark, landing), [quiet, ERRORS], out)
    assert _alerts(spark, out) == [(60, "a b")]


def test_late_event_counts_only_while_its_window_is_open(spark, scratch):
    landing, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    rule = FeedRule("all", "type", ("e",), WindowSpec(60), threshold=0)
    for i, batch in enumerate([[("a", 61, "e"), ("b", 115, "e")], [("c", 116, "e")], [("old", 62, "e")],
                               [("d", 200, "e")], [("late1", 63, "e")], [("late2", 64, "e")], [("z", 900, "e")]]):
        _land(spark, landing, i, batch)
    jobs.run_rule_alerts(file_stream(spark, landing), [rule], out)
    got = dict(_alerts(spark, out))
    assert set(got[60].split()) >= {"a", "b", "c", "old"} and "late2" not in got[60].split()
    assert got[180] == "d"


def _arrivals(spark, folder, batch_no, minutes):
    """One file of made-up messages: (event id, arrival in minutes)."""
    rows = [("app-logs", 0, batch_no * 100 + i, None, _msg(u, 0, "e"), T0 + timedelta(minutes=m))
            for i, (u, m) in enumerate(minutes)]
    spark.createDataFrame(rows, LOG_FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"b={batch_no:03d}"))


def test_redelivered_copies_are_dropped_and_first_arrivals_pass(spark, scratch):
    landing, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    _arrivals(spark, landing, 0, [("a", 0), ("a", 5), ("b", 1), (7, 1), (7, 1)])
    _arrivals(spark, landing, 1, [("a", 9), ("c", 55), ("a", 55)])
    jobs.run_dedup(file_stream(spark, landing, LOG_FEED_SCHEMA), out)
    # A restart: one copy of "a" more than an hour on, and a first arrival that lags by 50 minutes.
    _arrivals(spark, landing, 2, [("a", 61), ("c", 56), ("late", 11)])
    jobs.run_dedup(file_stream(spark, landing, LOG_FEED_SCHEMA), out)
    rows = read_log(spark, os.path.join(out, "events"), jobs.DEDUP_COLUMNS).collect()
    passed = sorted((r["uuid"], round((r["broker_time"] - T0.replace(tzinfo=None)).total_seconds() / 60)) for r in rows)
    assert passed == [("7", 1), ("7", 1), ("a", 0), ("a", 55), ("a", 61), ("b", 1), ("c", 55), ("late", 11)]


def test_late_log_survives_a_stop_between_its_two_writes(spark, scratch, monkeypatch):
    events = lambda seconds: spark.createDataFrame(
        [("t", 0, s, f"e{s}", T0 + timedelta(seconds=s), T0, json.dumps({"type": "error", "host": "h"})) for s in seconds],
        "topic string, kafka_partition int, msg_offset long, uuid string, event_time timestamp, broker_time timestamp, m string"
    ).withColumn("payload", F.parse_json("m"))
    rule = FeedRule("errors", "type", ("error",), WindowSpec(60), threshold=1, key_field="host")
    log_batch = jobs.late_event_logger(rule, scratch)
    log_batch(events([0, 300]), 0)

    def stop_at_mark(df, root, version):
        if root.endswith("high_water"):
            raise RuntimeError("stopped")
        write_version(df, root, version)
    with monkeypatch.context() as stopped:
        stopped.setattr(jobs, "write_version", stop_at_mark)
        with pytest.raises(RuntimeError):
            log_batch(events([10, 900]), 1)
    log_batch(events([10, 900]), 1)
    log_batch(events([600]), 2)
    late = read_log(spark, os.path.join(scratch, "log"), jobs.LATE_LOG_COLUMNS)
    assert sorted(r["uuid"] for r in late.collect()) == ["e10", "e600"]


def test_live_counts_read_only_the_host_of_each_event(spark, scratch, capsys):
    landing = os.path.join(scratch, "in")
    _land(spark, landing, 0, [("a", 61, "error")])
    jobs.live_window_counts_stream(file_stream(spark, landing)).explain()
    plan = capsys.readouterr().out
    assert '$["host"]' in plan and '$["uuid"]' not in plan
