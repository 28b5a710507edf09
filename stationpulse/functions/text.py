"""Text forms of records and results, as published on the message topics.

- counts and extremes: decimal text (``42``, ``-7``);
- temperature ranges: ``' Min:<min> Max:<max>'``, with a leading space;
- means: the Java text of a double (``5.75``, ``-6.0``, ``1.0E7``,
  ``1.0E-4``): the shortest decimal that reads back as the same double,
  with at least one fractional digit, in exponent form at or above 10^7 and
  below 10^-3.  Spark's cast of a DOUBLE to STRING prints exactly this form
  (on Java 17 a few extreme values such as 1e23 come out one digit longer);
- JSON payloads: every field written, nulls included, fields in the order
  the topic defines.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The characters with Unicode's property White_Space.
WHITE_SPACE = ("\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def integer_text(value: Column) -> Column:
    """Decimal text of an integer."""
    return value.cast("string")


def double_text(value: Column) -> Column:
    """Java text of a double, e.g. ``5.75``, ``-6.0``, ``1.0E7``."""
    return value.cast("double").cast("string")


def range_text(low: Column, high: Column) -> Column:
    """A temperature range as ``' Min:<low> Max:<high>'``."""
    return F.format_string(" Min:%d Max:%d", low, high)


def archive_line(key: Column, value: Column) -> Column:
    """``<key> => <value>``; a null side prints as ``null``."""
    return F.format_string("%s => %s", key, value)


def reading_audit_line(station: Column, temperature: Column, location: Column) -> Column:
    """``Key: <station> Temperature: <t> Location: <location>``; nulls print as ``null``."""
    return F.format_string("Key: %s Temperature: %s Location: %s",
                           station, temperature.cast("string"), location)


def alert_audit_line(station: Column, alert_type: Column, location: Column) -> Column:
    """``Key: <station> type: <type> Location: <location>``; nulls print as ``null``."""
    return F.format_string("Key: %s type: %s Location: %s", station, alert_type, location)


def json_object(*fields: tuple[str, Column]) -> Column:
    """A JSON object text with the given fields in order, nulls written as null."""
    return F.to_json(F.struct(*[col.alias(name) for name, col in fields]),
                     {"ignoreNullFields": "false"})


@F.pandas_udf(StringType())
def caseless_key(text: pd.Series) -> pd.Series:
    """A key that texts share if they match under Unicode's canonical caseless
    matching, without white space at both ends.  Spark has no function for
    this, so use it on distinct texts."""
    return text.map(lambda t: unicodedata.normalize("NFD", unicodedata.normalize(
        "NFD", t.strip(WHITE_SPACE)).casefold()), na_action="ignore")
