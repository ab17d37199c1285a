"""Text form and grouping key of a top-level field, on hand-written messages."""

import pytest
from pyspark.sql import functions as F

from vigil.functions.jsontext import exact_numbers, field, json_type_of, key_of, text_of
from vigil.operators.decode import decode

# (message, text of field a, key of field a, JSON type of a)
CASES = [
    ('{"a":"x"}', "x", '"x"', "string"),
    ('{"a":1}', "1", "1", "integer"),
    ('{"a":"1"}', "1", '"1"', "string"),
    ('{"a":1.0}', "1.0", "1.0", "fraction"),
    ('{"a":1.50}', "1.5", "1.5", "fraction"),
    ('{"a":1e3}', "1000.0", "1000.0", "fraction"),
    ('{"a":12345678.5}', "1.23456785E7", "1.23456785E7", "fraction"),
    ('{"a":123456789012345678901}', "123456789012345678901", "123456789012345678901", "integer"),
    ('{"a":true}', "true", "true", "boolean"),
    ('{"a":null}', "null", "null", "null"),
    ('{"a":"null"}', "null", '"null"', "string"),
    ('{"a":{"y":1,"b":2}}', "", '{"b":2,"y":1}', "object"),
    ('{"a":[1]}', "", "[1]", "array"),
    ('{"a":1,"a":2}', "2", "2", "integer"),
    ('{"a":22.0}', "22.0", "22.0", "fraction"),
    ('{"a":0.0001}', "1.0E-4", "1.0E-4", "fraction"),
    ('{"a":%s}' % ("9" * 39), "9" * 39, "9" * 39, "integer"),
    ('{"a": -%s ,"b":1}' % ("1234567890" * 200), "-" + "1234567890" * 200, "-" + "1234567890" * 200, "integer"),
    ('{"a":"%s"}' % ("9" * 39), "9" * 39, '"%s"' % ("9" * 39), "string"),
    ('{"a":"\\\\\\": %s, "}' % ("9" * 39), '\\": %s, ' % ("9" * 39), '"\\\\\\": %s, "' % ("9" * 39), "string"),
    ('{"a":[%s,"%s"]}' % ("9" * 39, "8" * 39), "", '[%s,"%s"]' % ("9" * 39, "8" * 39), "array"),
    ('{"a":1234567890123456789.0}', "1.23456789012345677E18", "1.23456789012345677E18", "fraction"),
    ('{"a":1234567890123456789}', "1234567890123456789", "1234567890123456789", "integer"),
    ('{"a":-0.0}', "-0.0", "-0.0", "fraction"),
    ('{"a":-0.01}', "-0.01", "-0.01", "fraction"),
    ('{}', None, None, None),
    ('{"A":"x"}', None, None, None),
]


@pytest.fixture(scope="module")
def rows(spark):
    df = spark.createDataFrame([(i, m) for i, (m, *_ ) in enumerate(CASES)], "i int, raw string")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    v = field(F.try_parse_json(exact_numbers(F.col("raw"))), "a")
    return {r["i"]: r for r in df.select("i", text_of(v).alias("text"), key_of(v).alias("key"),
                                         json_type_of(v).alias("type")).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_text_key_and_type(rows, i):
    _, text, key, kind = CASES[i]
    assert rows[i]["text"] == text
    assert rows[i]["key"] == key
    assert rows[i]["type"] == kind


def test_dotted_name_is_one_literal_key(spark):
    df = spark.createDataFrame([('{"a.b":1,"a":{"b":2}}',)], "raw string")
    assert df.select(text_of(field(F.parse_json("raw"), "a.b"))).first()[0] == "1"


def test_non_ascii_and_escapes(spark):
    df = spark.createDataFrame([('{"@timestamp":"x","m":"\\u00e9t\\u00e9 ok"}',)], "msg_value string")
    got = decode(df).select(text_of(field("payload", "m"))).first()[0]
    assert got == "été ok"
