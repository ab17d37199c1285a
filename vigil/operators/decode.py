"""Turn raw log messages into schemaless events, with a reject reason for the rest.

A message becomes an event when its text is one JSON object that has a
top-level ``@timestamp`` key. Everything else is kept, with a reason, so a
producer's broken messages can be counted and replayed instead of failing
the job:

* ``malformed_json``: NULL, empty, or not valid JSON;
* ``not_an_object``: valid JSON that is not an object (``[1]``, ``42``, ``null``);
* ``missing_timestamp``: an object without a top-level ``@timestamp``.

Duplicate keys are accepted and the last one wins. An event's time is its
``@timestamp`` when that is a string of exactly ``yyyy-MM-dd'T'HH:mm:ss.SSS'Z'``
naming a real instant (read as UTC); otherwise it is epoch zero.

The parse happens once per message (``try_parse_json``); every later field
lookup reads the binary VARIANT, not the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.jsontext import exact_numbers, field, field_path, text_of
from vigil.functions.timefmt import event_time_or_zero

MALFORMED_JSON = "malformed_json"
NOT_AN_OBJECT = "not_an_object"
MISSING_TIMESTAMP = "missing_timestamp"

TIMESTAMP_FIELD = "@timestamp"

# JSON text whose first non-blank character opens an object.
_OBJECT_START = r"^[ \t\n\r]*\{"
_END_MARKER = "end-of-message"


def allow_duplicate_keys(df: DataFrame) -> None:
    """Let the JSON parser accept repeated keys, keeping the last value.

    The setting is read when an expression is built, so it must be on before
    the decode expressions are created.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def decode(feed: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Add ``payload`` (VARIANT), ``reason`` and ``event_time`` to a feed of messages.

    All input columns are kept, one output row per input row. For rejects
    ``payload`` and ``event_time`` are NULL and ``reason`` says why.
    """
    allow_duplicate_keys(feed)
    # The parse is a one-element generator: later filters on event fields cannot be pushed
    # below a generator's output, so they never re-inline (and re-run) the JSON parse.
    # The message is parsed inside a list that a marker ends, so text after the JSON value shows as a
    # parse error or a further element instead of being ignored.
    raw = F.col(value_col)
    framed = feed.select("*", F.explode(F.array(F.try_parse_json(
        F.concat(F.lit("["), exact_numbers(raw), F.lit(f',"{_END_MARKER}"]'))))).alias("_framed"))
    whole = ((F.try_variant_get("_framed", "$[1]", "string") == _END_MARKER)
             & F.try_variant_get("_framed", "$[2]", "variant").isNull())
    parsed = (framed.select("*", F.explode(F.array(F.when(whole, F.try_variant_get("_framed", "$[0]", "variant"))))
                            .alias("_parsed")).drop("_framed"))
    # Only a string can have the layout of an event time, so one text of the field serves every use, whatever its type.
    # It is NULL for an absent field and for a JSON null.
    parsed = parsed.withColumn("_stamp", F.try_variant_get("_parsed", field_path(TIMESTAMP_FIELD), "string"))
    missing = F.col("_stamp").isNull() & field("_parsed", TIMESTAMP_FIELD).isNull()
    reason = (
        F.when(F.col("_parsed").isNull(), F.lit(MALFORMED_JSON))
        .when(~raw.rlike(_OBJECT_START), F.lit(NOT_AN_OBJECT))
        .when(missing, F.lit(MISSING_TIMESTAMP))
    )
    with_reason = parsed.withColumn("reason", reason)
    is_event = F.col("reason").isNull()
    return (
        with_reason
        .withColumn("payload", F.when(is_event, F.col("_parsed")))
        .withColumn("event_time", F.when(is_event, event_time_or_zero(F.col("_stamp"))))
        .drop("_parsed", "_stamp")
    )


def events_of(decoded: DataFrame) -> DataFrame:
    """Only the rows that are events."""
    return decoded.where(F.col("reason").isNull())


def rejects_of(decoded: DataFrame) -> DataFrame:
    """Only the rows that cannot be events."""
    return decoded.where(F.col("reason").isNotNull())


def decode_events(feed: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Decoded events only, with ``payload`` and ``event_time``."""
    return events_of(decode(feed, value_col))


def text_fields(payload: Column | str, names: dict[str, str]) -> list[Column]:
    """Columns holding the text form of several fields: ``{alias: field_name}``."""
    return [text_of(field(payload, name)).alias(alias) for alias, name in names.items()]
