"""Feed reports against brute-force pandas versions over the same decoded rows."""

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from vigil.plans import lateness
from vigil.plans.feed import decoded_feed


@pytest.fixture(scope="module")
def decoded(spark, sf01):
    rows = decoded_feed(spark, sf01).select(
        "topic", "kafka_partition", "msg_offset", "msg_value", "broker_time", "event_time", "reason",
        F.to_json("payload").alias("payload_json"))
    return rows.toPandas()


def test_reject_reasons_cover_every_row(decoded):
    assert len(decoded) == decoded[["reason"]].shape[0]
    events = decoded[decoded.reason.isna()]
    assert events.event_time.notna().all()
    for raw, reason in zip(decoded.msg_value, decoded.reason):
        if reason == "malformed_json":
            assert raw is None or raw.strip() == "" or not _valid(raw)


def _valid(raw):
    try:
        json.loads(raw)
        return True
    except ValueError:
        return False


def test_late_event_audit_brute_force(spark, sf01, decoded):
    got = lateness.late_event_audit(spark, sf01).toPandas()
    ev = decoded[decoded.reason.isna()].copy()
    ev["t"] = ev.event_time.astype("int64") // 1000
    order = ["broker_time", "topic", "kafka_partition", "msg_offset"]
    pos = ev.groupby(order, as_index=False)["t"].max().sort_values(order)
    pos["before"] = pos["t"].cummax().shift(1)
    ev = ev.merge(pos[order + ["before"]], on=order)
    expect = []
    for _, r in ev.iterrows():
        p = json.loads(r.payload_json)
        if p.get("event_type") != "login_failed" or "src_ip" not in p or pd.isna(r.before):
            continue
        cut = r.before - 10_000_000
        t = r.t
        late = sum(1 for k in range(t // 60_000_000 - 9, t // 60_000_000 + 1)
                   if k * 60_000_000 + 600_000_000 > t and k * 60_000_000 + 600_000_000 <= cut)
        if late:
            expect.append((r.topic, r.kafka_partition, r.msg_offset, late))
    assert sorted(zip(got.topic, got.kafka_partition, got.msg_offset, got.late_windows)) == sorted(expect)
