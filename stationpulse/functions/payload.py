"""Decoding and validation of JSON message payloads as column expressions.

Everything here runs inside the JVM: payloads of the usual form are read with
a regular expression, which takes a fraction of the time; any other is parsed
once into a VARIANT with ``try_parse_json`` and the fields are read from that
binary form.  No Python runs per row.

Rules for a payload to be valid:

- the value is UTF-8 text holding a JSON object (not an array or scalar);
- the object has no field besides the two the topic defines;
- readings: ``temperature`` is absent or null (read as 0), a JSON number
  (a fraction is truncated toward zero) or a string holding a decimal
  integer, and fits a 32-bit integer; booleans, words, objects and arrays
  are rejected;
- ``location`` (and an alert's ``type``) is absent or null (read as null), a
  string (kept as is) or another scalar (kept as its JSON text); an object
  or array is rejected.

A rejected message carries the first reason that applies, in the order
``not_json``, ``unknown_field``, ``bad_temperature``/``bad_type``,
``bad_location``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

VALID = "valid"
NOT_JSON = "not_json"
UNKNOWN_FIELD = "unknown_field"
BAD_TEMPERATURE = "bad_temperature"
BAD_TYPE = "bad_type"
BAD_LOCATION = "bad_location"

READING_FIELDS = ("temperature", "location")
ALERT_FIELDS = ("type", "location")

# A string temperature must be an optionally signed run of decimal digits.
_DECIMAL_INTEGER = r"^[+-]?[0-9]+\z"


def utf8_text(binary: Column) -> Column:
    """Bytes decoded as UTF-8; invalid sequences become U+FFFD, as a
    message-log string deserializer does."""
    return F.make_valid_utf8(binary.cast("string"))


def _plain_pattern(first: str, first_value: str) -> str:
    space = r"[ \t\r\n]*"
    parts = (r"\{", f'"{first}"', ":", first_value, ",", '"location"', ":", r'"([^"\\\x00-\x1f]*)"', r"\}")
    return "^" + space + space.join(parts) + space + r"\z"


#: The usual payloads, by their first field: two fields in the usual order, a
#: temperature of up to nine digits, and texts without escapes.
PLAIN = {
    "temperature": _plain_pattern("temperature", "(-?(?:0|[1-9][0-9]{0,8}))"),
    "type": _plain_pattern("type", r'"([^"\\\x00-\x1f]*)"'),
}


def is_plain(value: Column, first: str) -> Column:
    """True for a valid payload that :func:`plain_fields` can read; false for
    any other, null included."""
    text = value.cast("string")
    return F.coalesce(F.is_valid_utf8(text) & text.rlike(PLAIN[first]), F.lit(False))


def plain_fields(value: Column, first: str) -> tuple[Column, Column]:
    """The two fields of a plain payload, as its JSON parse gives them.  Its
    texts hold no quotes, so the quotes around them tell where they are."""
    text = value.cast("string")
    location = F.substring_index(F.substring_index(text, '"', -2), '"', 1)
    if first == "temperature":
        number = F.substring_index(F.substring_index(text, ",", 1), ":", -1)
        return number.cast("int"), location
    return F.substring_index(F.substring_index(text, '"', 4), '"', -1), location


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def parse_object(value: Column) -> Column:
    """Parse a payload into a map of field name to VARIANT.

    Null unless the bytes are valid UTF-8 text forming a JSON object and
    nothing else.  The parser stops after the first value, so the text is
    parsed as the first of two elements, the second being its hash: text
    that goes on after its value can't be followed by that hash.
    """
    text = value.cast("string")
    mark = F.xxhash64(text)
    both = F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]"))
    parsed = F.try_parse_json(F.when(F.is_valid_utf8(text), both))
    whole = F.transform(F.array(parsed), lambda p: F.when(
        F.try_variant_get(p, "$[1]", "bigint") == mark, F.try_variant_get(p, "$[0]", "map<string,variant>")))
    return F.element_at(whole, 1)


def only_fields(fields: Column, allowed: tuple[str, ...]) -> Column:
    """True when every field name of the object is one of ``allowed``.

    Counted rather than iterated: the object has no other field exactly
    when its size equals the number of allowed names it contains.  This
    stays in generated code, unlike a lambda over the keys.
    """
    present = [F.map_contains_key(fields, name).cast("int") for name in allowed]
    total = present[0]
    for flag in present[1:]:
        total = total + flag
    return F.size(fields) == total


def kind_of(element: Column) -> Column:
    """Type name of a VARIANT element: BIGINT, DECIMAL(p,s), DOUBLE,
    STRING, BOOLEAN, VOID (JSON null), OBJECT<...> or ARRAY<...>; null when
    the element is absent."""
    return F.schema_of_variant(element)


def _is_number(kind: Column) -> Column:
    return (kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")
            | kind.startswith("DECIMAL"))


def is_nested_kind(kind: Column) -> Column:
    """True when the element is a JSON object or array (false when absent)."""
    return F.coalesce(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(False))


def temperature_value(element: Column, kind: Column) -> Column:
    """The temperature as INT, or null when the element is not a valid one.

    ``kind`` is :func:`kind_of` the element.  Absent or JSON null gives 0.
    Numbers are truncated toward zero and must fit 32 bits; strings must
    hold a decimal integer that fits 32 bits.
    """
    as_text = F.try_variant_get(element, "$", "string")
    return (F.when(element.isNull() | (kind == "VOID"), F.lit(0))
            .when(_is_number(kind), F.try_variant_get(element, "$", "int"))
            .when((kind == "STRING") & as_text.rlike(_DECIMAL_INTEGER),
                  F.try_variant_get(element, "$", "int")))


def text_value(element: Column, kind: Column) -> Column:
    """A text field: strings as they are, other scalars as their JSON text
    (integers and booleans as written, numbers with a fraction or exponent
    as the text of the double they denote, e.g. ``1000.0``, unless they have
    more digits than a double holds), absent or null as null.  Objects and arrays give null as well; check
    them with :func:`is_nested_kind`."""
    exact = kind.rlike(r"^DECIMAL\((1[6-9]|[23][0-9]),")  # more digits than a double holds
    fractional = ~exact & (kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"))
    return (F.when(element.isNull() | (kind == "VOID"), F.lit(None).cast("string"))
            .when(kind == "STRING", F.try_variant_get(element, "$", "string"))
            .when(fractional, F.try_variant_get(element, "$", "double").cast("string"))
            .when(~is_nested_kind(kind), F.to_json(element)))


def reading_payload(fields: Column, temperature: Column, temperature_kind: Column,
                    location: Column, location_kind: Column, allow_others: bool = False) -> Column:
    """Decode parsed reading fields into ``struct(outcome, temperature,
    location)``; ``outcome`` is ``valid`` or the reject reason.  With
    ``allow_others``, further fields are ignored instead of rejected.

    ``fields`` is :func:`parse_object` of the payload; the other arguments
    are its two elements and their :func:`kind_of`, computed once upstream.
    """
    value = temperature_value(temperature, temperature_kind)
    outcome = (F.when(fields.isNull(), F.lit(NOT_JSON))
               .when(F.lit(not allow_others) & ~only_fields(fields, READING_FIELDS), F.lit(UNKNOWN_FIELD))
               .when(value.isNull(), F.lit(BAD_TEMPERATURE))
               .when(is_nested_kind(location_kind), F.lit(BAD_LOCATION))
               .otherwise(F.lit(VALID)))
    return F.struct(outcome.alias("outcome"),
                    value.alias("temperature"),
                    text_value(location, location_kind).alias("location"))


def alert_payload(fields: Column, alert_type: Column, type_kind: Column,
                  location: Column, location_kind: Column) -> Column:
    """Decode parsed alert fields into ``struct(outcome, type, location)``."""
    outcome = (F.when(fields.isNull(), F.lit(NOT_JSON))
               .when(~only_fields(fields, ALERT_FIELDS), F.lit(UNKNOWN_FIELD))
               .when(is_nested_kind(type_kind), F.lit(BAD_TYPE))
               .when(is_nested_kind(location_kind), F.lit(BAD_LOCATION))
               .otherwise(F.lit(VALID)))
    return F.struct(outcome.alias("outcome"),
                    text_value(alert_type, type_kind).alias("type"),
                    text_value(location, location_kind).alias("location"))
