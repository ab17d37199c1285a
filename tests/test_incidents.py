"""Incidents, merged windows and evidence, against plain loops over the alerts that they come from."""

import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from vigil.operators.rules import apply_rule
from vigil.plans import incidents, rulebook
from vigil.plans.feed import feed_events


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("job, rule", [(incidents.suppress_overlaps, rulebook.ANY_ERROR_EVERYWHERE),
                                       (incidents.suppress_overlaps_keyed, rulebook.PORT_SCAN)])
def test_merged_windows(spark, tables, job, rule):
    width, epoch = timedelta(seconds=2 * rule.window.size_s), datetime(1970, 1, 1)
    buckets = defaultdict(list)
    for a in apply_rule(feed_events(spark, tables), rule, keyed_output=True).collect():
        last = a["window_end"] - timedelta(microseconds=1)
        buckets[a["key"], epoch + (last - epoch) // width * width].append(a["uuids"])
    expected = {k: (len(lists), Counter({u for ids in lists for u in ids})) for k, lists in buckets.items()}
    found = {(r.asDict().get("key"), r["bucket_start"]): (r["window_count"], Counter(r["uuids"])) for r in job(spark, tables).collect()}
    assert found == expected


def test_evidence(spark, tables):
    expected = {(a["key"], a["window_start"]): a["uuids"]
                for a in apply_rule(feed_events(spark, tables), rulebook.SSH_BRUTEFORCE).collect()}
    found = defaultdict(list)
    for r in sorted(incidents.alert_evidence_events(spark, tables).collect(), key=lambda r: r["position"]):
        found[r["key"], r["window_start"]].append(r["uuid"])
        assert r["position"] == len(found[r["key"], r["window_start"]])
    assert found == expected
