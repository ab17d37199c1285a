"""Tables that change a few parts at a time, against a plain dictionary."""

import os
import random
from datetime import datetime, timedelta, timezone

from vigil.sources.parted import day_of, merge_parts, read_parts
from vigil.sources.snapshots import committed_versions

SCHEMA = "name string, at timestamp, n long"
T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


def rows_of(table):
    return {(r["name"], r["at"] and r["at"].replace(tzinfo=timezone.utc)): r["n"] for r in table.collect()}


def test_merges_equal_a_dictionary_and_null_keys_are_equal(spark, scratch):
    rng, expected = random.Random(3), {}
    for version in range(4):
        keys = {(rng.choice(["a", "b", None]), rng.choice([None, *(T0 + timedelta(hours=7 * k) for k in range(20))]))
                for _ in range(25)}
        change = {key: version * 100 + i for i, key in enumerate(keys)}
        expected |= change
        merge_parts(spark.createDataFrame([(*k, n) for k, n in change.items()], SCHEMA), scratch, ["name", "at"], day_of("at"))
        table = read_parts(spark, scratch, SCHEMA)
        assert table.count() == len(expected) and rows_of(table) == expected


def test_a_change_writes_only_the_parts_it_touches(spark, scratch):
    days = lambda *numbers: spark.createDataFrame([("x", T0 + timedelta(days=d), d) for d in numbers], SCHEMA)
    merge_parts(days(*range(30)), scratch, ["name", "at"], day_of("at"))
    before = set(os.listdir(os.path.join(scratch, "rows")))
    merge_parts(days(4, 31), scratch, ["name", "at"], day_of("at"))
    (new,) = set(os.listdir(os.path.join(scratch, "rows"))) - before
    assert len([f for f in os.listdir(os.path.join(scratch, "rows", new)) if f.startswith("_part=")]) == 2
    assert read_parts(spark, scratch, SCHEMA).count() == 31


def test_repeated_and_empty_changes(spark, scratch):
    rows = spark.createDataFrame([("x", T0, 1)], SCHEMA)
    assert read_parts(spark, scratch, SCHEMA).count() == 0
    merge_parts(rows, scratch, ["name", "at"], day_of("at"), version=5)
    merge_parts(rows.selectExpr("name", "at", "n + 1 AS n"), scratch, ["name", "at"], day_of("at"), version=5)
    merge_parts(rows.where("false"), scratch, ["name", "at"], day_of("at"), version=6)
    assert rows_of(read_parts(spark, scratch, SCHEMA)) == {("x", T0): 1}
    assert [v for v, _ in committed_versions(spark, os.path.join(scratch, "manifest"))] == [5, 6]
