"""How rules see the fields of a schemaless JSON event.

An event is a VARIANT parsed from the message text. A rule names one
literal top-level key (a dot is part of the name, never a path step) and
sees that field in one of two forms:

* its *text*, used by projections and filters: a string as it is, an
  integer as its digits, a fraction as the shortest decimal that reads
  back to the same double (``1.0``, ``1.5``, ``1.23456785E7``), ``true`` or
  ``false``, ``null`` for a JSON null, the empty string for an object or an
  array, and SQL NULL when the key is absent;
* its *key*, used for grouping: the value as compact JSON, so that ``1``,
  ``1.0`` and ``"1"`` stay apart while case and white space are kept.

VARIANT stores a JSON number with a fraction part as DECIMAL with its
trailing zeros dropped (``22.0`` becomes ``DECIMAL(2,0)``), while a true
integer becomes BIGINT, or DECIMAL with precision 19 or more and scale 0
once it no longer fits in 64 bits. That difference is what tells a whole
fraction from an integer here. ``exact_numbers`` prepares the few messages
with numbers for which it fails. Everything below is a built-in Spark
expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# VARIANT type names (as printed by schema_of_variant) that hold JSON integers.
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# A DECIMAL with scale 0 and at least 19 digits is an integer beyond 64 bits.
_WIDE_INTEGER = r"^DECIMAL\((19|[2-3][0-9]),0\)$"


# Stands before the digits of an integer that is kept as a string. The code point is no character of any text.
LONG_INTEGER = "\uffff"
# Messages without either of these need no preparation. Two plain searches take half the time of one for both.
_LONG_DIGITS, _MINUS_ZERO = "[0-9]{19}", "-0.0"
# A string, once escapes are put aside, or a number that VARIANT would not keep as it is.
_STRING_OR_NUMBER = (r'("[^"]*+"|(?<![0-9.eE+-])-?(?:[1-9][0-9]{38,}+(?![.eE])'
                     r'|[1-9][0-9]{18,}+\.0++(?![0-9eE])|0\.0++(?![0-9eE])))')


def exact_numbers(message: Column) -> Column:
    """A JSON message in which VARIANT keeps all that rules see of its numbers.

    Integers of 39 digits and more, which it would round, become marked strings. Whole fractions of 19 digits and
    more, which would look like integers, and minus zero get an exponent. Nearly all messages stay as they are.
    """
    # Escaped backslashes and quotes are put aside, so that strings end at the next quote. Strings and numbers are then
    # set apart together, which keeps digits inside strings out of it, and strings are put back. All of this is
    # generated code; functions with lambdas would take the whole decoding step out of it.
    aside = F.replace(F.replace(message, F.lit("\\\\"), F.lit("\x01")), F.lit('\\"'), F.lit("\x02"))
    apart = F.regexp_replace(aside, _STRING_OR_NUMBER, "\x03$1\x03")
    numbers = F.replace(F.replace(apart, F.lit('\x03"'), F.lit('"')), F.lit('"\x03'), F.lit('"'))
    marked = F.regexp_replace(numbers, "\x03(-?[0-9]+)\x03", f'"{LONG_INTEGER}$1"')
    exact = F.regexp_replace(marked, "\x03([-0-9.]+)\x03", "$1e0")
    back = F.replace(F.replace(exact, F.lit("\x02"), F.lit('\\"')), F.lit("\x01"), F.lit("\\\\"))
    inexact = message.contains(_MINUS_ZERO) | message.rlike(_LONG_DIGITS)
    return F.when(inexact & ~message.rlike("[\x01-\x03]"), back).otherwise(message)


def _without_mark(text: Column) -> Column:
    return F.when(text.startswith(LONG_INTEGER), F.substring(text, 2, 2**31 - 1)).otherwise(text)


def field_path(name: str) -> str:
    """VARIANT path that selects the literal top-level key ``name``."""
    if '"' not in name:
        return '$["' + name + '"]'
    if "'" not in name:
        return "$['" + name + "']"
    raise ValueError(f"field name holds both quote characters: {name!r}")


def field(payload: Column | str, name: str) -> Column:
    """The value of the top-level key ``name`` as a VARIANT; NULL when absent."""
    return F.try_variant_get(payload, field_path(name), "variant")


def variant_kind(value: Column) -> Column:
    """Type name of a VARIANT value as printed by ``schema_of_variant``."""
    return F.schema_of_variant(value)


def _is_fraction(kind: Column) -> Column:
    return (kind == "DOUBLE") | (kind == "FLOAT") | (
        kind.startswith("DECIMAL") & ~kind.rlike(_WIDE_INTEGER)
    )


def text_of(value: Column) -> Column:
    """Text form of a VARIANT value (see the module docstring)."""
    kind = variant_kind(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(kind == "STRING", _without_mark(value.cast("string")))
        .when(kind == "VOID", F.lit("null"))
        .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(""))
        .when(_is_fraction(kind), F.try_variant_get(value, "$", "double").cast("string"))
        .otherwise(value.cast("string"))
    )


def key_of(value: Column) -> Column:
    """Grouping key of a VARIANT value: compact JSON, fractions in text form."""
    kind, json = variant_kind(value), F.to_json(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(kind.startswith("DECIMAL") & ~kind.rlike(_WIDE_INTEGER),
              F.try_variant_get(value, "$", "double").cast("string"))
        .when(json.contains(LONG_INTEGER), F.regexp_replace(json, f'"{LONG_INTEGER}(-?[0-9]+)"', "$1"))
        .otherwise(json)
    )


def json_type_of(value: Column) -> Column:
    """JSON type of a VARIANT value: string, integer, fraction, boolean, null, object, array."""
    kind = variant_kind(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(kind == "STRING", F.when(value.cast("string").startswith(LONG_INTEGER), "integer").otherwise("string"))
        .when(kind.isin(*_INTEGER_TYPES) | kind.rlike(_WIDE_INTEGER), F.lit("integer"))
        .when(_is_fraction(kind), F.lit("fraction"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .when(kind == "VOID", F.lit("null"))
        .when(kind.startswith("OBJECT"), F.lit("object"))
        .when(kind.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lower(kind))
    )


def string_of(value: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    text = value.cast("string")
    return F.when((variant_kind(value) == "STRING") & ~text.startswith(LONG_INTEGER), text)


def integer_of(value: Column) -> Column:
    """The value as BIGINT when it is a JSON integer that fits 64 bits, else NULL."""
    return F.when(variant_kind(value).isin(*_INTEGER_TYPES), F.try_variant_get(value, "$", "bigint"))


def field_text(payload: Column | str, name: str) -> Column:
    """Text form of the top-level field ``name``."""
    return text_of(field(payload, name))


def field_key(payload: Column | str, name: str) -> Column:
    """Grouping key of the top-level field ``name``."""
    return key_of(field(payload, name))
