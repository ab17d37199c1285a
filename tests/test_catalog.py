"""Rule catalog resolution, the one-pass catalog replay, backtests and the threshold search."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from vigil.operators.catalog import catalog_alerts, resolve_catalog, runnable_rules
from vigil.operators.rules import apply_rules
from vigil.plans.feed import feed_events
from vigil.sources.tables import DETECTION_RULES_SCHEMA, read_detection_rules

NOW = datetime(2026, 3, 1)


def _rule(name, version, enabled=True, window=60, slide=None, threshold=1, values=("x",), key=None):
    return (name, version, NOW, enabled, None, "f", list(values), key, window, slide, threshold, False, None, "d")


def test_resolution_takes_newest_version_and_first_problem(spark):
    rows = [
        _rule("a", 1), _rule("a", 2, enabled=False),             # newest disabled, older valid: disabled
        _rule("b", 1, window=0, threshold=None),                 # first failing check wins
        _rule("c", 3, slide=-5), _rule("d", 1, threshold=-1), _rule("e", 1, values=()),
        _rule("f", 1, slide=120, key="host"),                    # valid, gapped and keyed
        _rule("F", 1),                                           # names are exact
    ]
    got = {r["rule_name"]: r for r in resolve_catalog(spark.createDataFrame(rows, DETECTION_RULES_SCHEMA)).collect()}
    assert {k: v["problem"] for k, v in got.items()} == {
        "a": "disabled", "b": "bad_window", "c": "bad_slide", "d": "bad_threshold", "e": "no_values",
        "f": None, "F": None}
    assert got["f"]["gapped"] and got["f"]["keyed"] and got["f"]["slide_s"] == 120
    assert got["F"]["slide_s"] == 60 and not got["F"]["gapped"]


def test_one_pass_equals_rule_by_rule(spark, sf01):
    rules = runnable_rules(read_detection_rules(spark, sf01))
    events = feed_events(spark, sf01)
    cols = ["name", "key", "window_start", "window_end", "event_count", "uuids", "shortDesc", "desc", "esQuery"]
    one_pass = catalog_alerts(events, rules).select(*cols)
    by_rule = apply_rules(events, rules).select(*cols)
    assert one_pass.count() == by_rule.count() > 0
    assert one_pass.exceptAll(by_rule).count() == 0 and by_rule.exceptAll(one_pass).count() == 0


@pytest.mark.parametrize("job", ["approx_spray_distinct_users", "approx_scan_distinct_ports"])
def test_approx_distinct_within_bounds(spark, sf01, job):
    from vigil.plans import spray
    got = getattr(spray, job)(spark, sf01).toPandas()
    if job == "approx_spray_distinct_users":
        exact = spray.spray_distinct_users(spark, sf01).toPandas()
        est, ex = "distinct_users_est", "distinct_users"
        keys = ["src_ip", "window_start"]
    else:
        conn = spark.read.parquet(f"{sf01}/conn_events.parquet").where(
            F.col("action").isin("deny", "drop") & F.col("dst_port").isNotNull())
        exact = (conn.groupBy("src_ip", "dst_ip", F.window("event_time", "60 seconds").start.alias("window_start"))
                 .agg(F.countDistinct("dst_port").alias("ports")).where("ports > 14").toPandas())
        est, ex = "ports_est", "ports"
        keys = ["src_ip", "dst_ip", "window_start"]
    merged = got.merge(exact, on=keys, how="outer")
    for _, r in merged.iterrows():
        if r[est] == r[est]:
            true = r[ex] if r[ex] == r[ex] else 0
            assert abs(r[est] - true) <= max(1, 0.1 * true)


def test_a_catalog_without_runnable_rules_gives_an_empty_table(spark, sf01):
    from vigil.operators.catalog import catalog_alerts, window_counts
    from vigil.plans.feed import feed_events

    events = feed_events(spark, sf01)
    assert window_counts(events, []).count() == 0
    assert catalog_alerts(events, []).count() == 0
