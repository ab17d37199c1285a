"""Decoding messages: reject reasons and event time."""

from datetime import datetime, timezone

from vigil.operators.decode import decode


def _one(spark, value):
    df = spark.createDataFrame([(value,)], "msg_value string")
    return decode(df).select("reason", "event_time").first()


def _utc(*args):
    return datetime(*args, tzinfo=timezone.utc).replace(tzinfo=None)


EPOCH = _utc(1970, 1, 1)


def test_exact_timestamp_is_utc(spark):
    r = _one(spark, '{"@timestamp":"2024-01-01T00:00:01.500Z"}')
    assert r["reason"] is None
    assert r["event_time"] == _utc(2024, 1, 1, 0, 0, 1, 500000)


def test_other_timestamp_shapes_are_epoch_zero(spark):
    for ts in ["2024-01-01T00:00:01Z", "2024-01-01T00:00:01.500+01:00", "junk", "2024-13-01T00:00:00.000Z",
               "2024-01-01T00:00:01.123456Z", "2024-01-01 00:00:01.500Z", "2026-02-30T00:00:00.000Z"]:
        r = _one(spark, '{"@timestamp":"%s"}' % ts)
        assert r["reason"] is None and r["event_time"] == EPOCH, ts
    for raw in ['{"@timestamp":1772715490596}', '{"@timestamp":null}', '{"@timestamp":{"x":1}}']:
        r = _one(spark, raw)
        assert r["reason"] is None and r["event_time"] == EPOCH, raw


def test_reject_reasons(spark):
    assert _one(spark, '{"uuid":"a"}')["reason"] == "missing_timestamp"
    assert _one(spark, "{bad")["reason"] == "malformed_json"
    assert _one(spark, "")["reason"] == "malformed_json"
    assert _one(spark, None)["reason"] == "malformed_json"
    for raw in ["[1]", "42", '"s"', "null"]:
        assert _one(spark, raw)["reason"] == "not_an_object", raw


def test_last_duplicate_key_wins(spark):
    df = spark.createDataFrame([('{"@timestamp":"x","@timestamp":"2024-01-01T00:00:00.000Z"}',)], "msg_value string")
    assert decode(df).first()["event_time"] == _utc(2024, 1, 1)


def test_text_around_the_json_value_is_malformed(spark):
    # Made-up messages: only the first two are one JSON value.
    stamp = '{"@timestamp": "2026-03-02T00:00:00.000Z"}'
    messages = {stamp: None, " [1] ": "not_an_object", stamp + " trailing": "malformed_json", stamp * 2: "malformed_json",
                stamp + "]": "malformed_json", "[1] {": "malformed_json", stamp + "," + stamp: "malformed_json",
                "null": "not_an_object", "": "malformed_json"}
    df = decode(spark.createDataFrame([(m,) for m in messages], "msg_value string"))
    assert {r["msg_value"]: r["reason"] for r in df.collect()} == messages


def test_a_line_break_after_the_timestamp_is_unreadable(spark):
    # A made-up message.
    df = decode(spark.createDataFrame([('{"@timestamp": "2026-03-02T00:00:00.000Z\\n"}',)], "msg_value string"))
    assert df.selectExpr("unix_seconds(event_time)").first()[0] == 0


def test_event_time_reads_the_field_once(spark):
    df = decode(spark.createDataFrame([("{}",)], "msg_value string")).select("event_time")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count('$["@timestamp"], StringType') == 1 and "schemaOfVariant" not in plan


def test_only_strings_are_event_times(spark):
    for value in ("null", "12", "1.5", "true", '["2024-01-01T00:00:01.500Z"]', '{"a":1}', "9" * 40):
        r = _one(spark, f'{{"@timestamp":{value}}}')
        assert (r["reason"], r["event_time"]) == (None, EPOCH), value
