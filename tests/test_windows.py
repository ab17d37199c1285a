"""Window bounds, the strict threshold, gapped windows and suppression on small made-up inputs."""

from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vigil.operators.alerts import AlertText, create_alerts
from vigil.operators.suppress import suppress_fired
from vigil.operators.windows import WindowSpec, collect_windows

T0 = datetime(1970, 1, 1)


def _events(spark, rows):
    data = [(u, T0 + timedelta(seconds=s), h) for u, s, h in rows]
    return spark.createDataFrame(data, "uuid string, event_time timestamp, host string")


HOSTS = [("a", 60, "h1"), ("b", 61, "h1"), ("d", 119, "h1"), ("e", 120, "h1"), ("c", 90, "h2"), ("f", 121, "h2")]


def _fired(spark, spec, n, keyed=False, rows=HOSTS):
    out = collect_windows(_events(spark, rows), time_col="event_time", spec=spec,
                          evidence=[F.col("event_time"), F.col("uuid")],
                          key=F.col("host") if keyed else None, threshold=n)
    got = {}
    for r in out.collect():
        start = int((r["window_start"] - T0).total_seconds())
        ids = " ".join(e["uuid"] for e in r["events"])
        got[(r["key"], start) if keyed else start] = ids
    return got


def test_tumbling_strict_threshold(spark):
    assert _fired(spark, WindowSpec(60), 2) == {60: "a b c d"}


def test_sliding_each_window_alerts(spark):
    assert _fired(spark, WindowSpec(60, 30), 2) == {60: "a b c d", 90: "c d e f"}


def test_keyed(spark):
    assert _fired(spark, WindowSpec(60), 2, keyed=True) == {("h1", 60): "a b d"}
    assert _fired(spark, WindowSpec(60, 30), 2, keyed=True) == {("h1", 60): "a b d"}


def test_gapped_windows_skip_the_gaps(spark):
    out = collect_windows(_events(spark, HOSTS), time_col="event_time", spec=WindowSpec(30, 60),
                          evidence=[F.col("event_time"), F.col("uuid")], threshold=1)
    got = {int((r["window_start"] - T0).total_seconds()): (int((r["window_end"] - T0).total_seconds()),
                                                            " ".join(e["uuid"] for e in r["events"]))
           for r in out.collect()}
    assert got == {60: (90, "a b"), 120: (150, "e f")}


def test_suppression_buckets_by_last_instant(spark):
    rows = [("a", 100, "x"), ("b", 101, "x"), ("c", 125, "x"), ("d", 126, "x")]
    spec = WindowSpec(60, 30)
    windows = collect_windows(_events(spark, rows), time_col="event_time", spec=spec,
                              evidence=[F.col("event_time"), F.col("uuid")], threshold=1)
    assert {int((r["window_start"] - T0).total_seconds()): " ".join(e["uuid"] for e in r["events"])
            for r in windows.collect()} == {60: "a b", 90: "a b c d", 120: "c d"}
    evidence = windows.select("window_start", "window_end", F.explode("events").alias("e")).select(
        "window_start", "window_end", "e.event_time", "e.uuid")
    merged = suppress_fired(evidence, spec, "r", keyed=False)
    got = {int((r["bucket_start"] - T0).total_seconds()): (r["window_count"], " ".join(r["uuids"]))
           for r in merged.collect()}
    assert got == {0: (1, "a b"), 120: (2, "a b c d")}


def test_alert_search_string_and_empty_list(spark):
    df = spark.createDataFrame([(["a", "b", "a"],), (["a", None],), (['a"b'],), ([],)], "uuids array<string>")
    df = df.select("uuids", F.lit(None).cast("timestamp").alias("window_start"),
                   F.lit(None).cast("timestamp").alias("window_end"), F.lit(0).alias("event_count"))
    got = [r["esQuery"] for r in create_alerts(df, AlertText("n", None, "d"), keyed=False).collect()]
    assert got == ['uuid: ("a" OR "b" OR "a")', 'uuid: ("a" OR "null")', 'uuid: ("a"b")', None]


def test_wire_message_layout(spark):
    from vigil.sources.sinks import alert_messages
    df = spark.createDataFrame([(["a", "b"], "n", None, "d", 'uuid: ("a" OR "b")')],
                               "uuids array<string>, name string, shortDesc string, desc string, esQuery string")
    msg = alert_messages(df).first()["value"]
    assert msg.startswith('{\n  "uuids" : [ "a", "b" ],\n  "name" : "n",\n  "shortDesc" : null,')
    assert msg.index('"desc"') < msg.index('"esQuery"')


times = st.lists(st.tuples(st.integers(0, 900), st.sampled_from(["h1", "h2", "h3"])), min_size=1, max_size=40)


@settings(max_examples=8, deadline=None)
@given(times, st.integers(0, 4))
def test_laws(spark, rows, n):
    data = [(str(i), s, h) for i, (s, h) in enumerate(rows)]
    tumbling = _fired(spark, WindowSpec(60), n, keyed=True, rows=data)
    same = _fired(spark, WindowSpec(60, 60), n, keyed=True, rows=data)
    assert tumbling == same
    higher = _fired(spark, WindowSpec(120, 30), n + 1, keyed=True, rows=data)
    lower = _fired(spark, WindowSpec(120, 30), n, keyed=True, rows=data)
    assert set(higher) <= set(lower)
    # Brute force: every (host, window start) with more than n events.
    brute = {}
    for i, (s, h) in enumerate(rows):
        for start in range((s // 30) * 30 - 90, s + 1, 30):
            if start >= 0 and start <= s < start + 120 or (start < 0 and start <= s < start + 120):
                brute.setdefault((h, start), []).append((s, str(i)))
    expect = {k: " ".join(u for _, u in sorted(v)) for k, v in brute.items() if len(v) > n}
    assert lower == expect
