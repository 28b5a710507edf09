"""Ingest: decode captured messages into typed readings and alerts.

Every message is decoded once into an *outcome* (``valid`` or the reason it
is rejected) plus its typed fields.  Valid rows form the readings or alerts
table; the others form the quarantine table, keeping the message text so it
can be inspected or replayed.  The two together account for every message
exactly once.  Repeated messages are kept: each row is its own event.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationpulse.functions import payload as P
from stationpulse.schemas import ALERT_COLUMNS, READING_COLUMNS, REJECT_COLUMNS


_BASE = ["topic", "partition", "offset", "ts", "station", "key", "value"]


def _decode(messages: DataFrame, payload_struct, field_names: tuple[str, str]) -> DataFrame:
    # The decode runs inside a Generate over a one-element array.  Filters and
    # projections above it see its result as mere columns, so the optimizer
    # cannot copy the decode into each of them.  A payload is matched once with
    # the plain form, and parsed, once, only if it has another.
    first, second = field_names

    def parsed_payload(fields: Column) -> Column:
        one, two = fields.getItem(first), fields.getItem(second)
        elements = F.struct(fields.alias("fields"), one.alias("e1"), two.alias("e2"),
                            P.kind_of(one).alias("k1"), P.kind_of(two).alias("k2"))
        return P.bind(elements, lambda e: payload_struct(e["fields"], e["e1"], e["k1"], e["e2"], e["k2"]))

    value = F.col("value")
    one, two = P.plain_fields(value, first)
    usual = F.struct(F.lit(P.VALID).alias("outcome"), one.alias(first), two.alias(second))
    payload = F.when(F.col("plain"), usual).otherwise(P.bind(P.parse_object(value), parsed_payload))
    return (messages
            .select("topic", "partition", "offset", F.col("timestamp").alias("ts"),
                    P.utf8_text(F.col("key")).alias("station"), "key", "value",
                    P.is_plain(value, first).alias("plain"))
            .select(*_BASE, F.inline(F.array(payload))))


def decode_readings(messages: DataFrame, allow_others: bool = False) -> DataFrame:
    """Reading messages with their decode: ``topic, partition, offset, ts,
    station, key, value, outcome, temperature, location``.  With
    ``allow_others``, fields that readings don't have are ignored."""
    return _decode(messages, partial(P.reading_payload, allow_others=allow_others), P.READING_FIELDS)


def decode_alerts(messages: DataFrame) -> DataFrame:
    """Alert messages with their decode: ``topic, partition, offset, ts,
    station, key, value, outcome, type, location``."""
    return _decode(messages, P.alert_payload, P.ALERT_FIELDS)


def valid_readings(messages: DataFrame) -> DataFrame:
    """Typed readings, one row per valid reading message, repeats included:
    ``station, ts, temperature, location, partition, offset``."""
    return (decode_readings(messages)
            .where(F.col("outcome") == P.VALID)
            .select(*READING_COLUMNS))


def valid_alerts(messages: DataFrame) -> DataFrame:
    """Typed alerts, one row per valid alert message, repeats included:
    ``station, ts, type, location, partition, offset``."""
    return (decode_alerts(messages)
            .where(F.col("outcome") == P.VALID)
            .select(*ALERT_COLUMNS))


def rejects(decoded: DataFrame) -> DataFrame:
    """The quarantine side of a decode: ``partition, offset, key, value,
    reason`` with key and value as UTF-8 text."""
    return (decoded
            .where(F.col("outcome") != P.VALID)
            .select("partition", "offset",
                    P.utf8_text(F.col("key")).alias("key"),
                    P.utf8_text(F.col("value")).alias("value"),
                    F.col("outcome").alias("reason"))
            .select(*REJECT_COLUMNS))


def reading_rejects(messages: DataFrame) -> DataFrame:
    """Reading messages that fail validation, with the first failing reason."""
    return rejects(decode_readings(messages))


def alert_rejects(messages: DataFrame) -> DataFrame:
    """Alert messages that fail validation, with the first failing reason."""
    return rejects(decode_alerts(messages))


def validation_report(reading_messages: DataFrame, alert_messages: DataFrame) -> DataFrame:
    """Messages per topic and outcome: ``topic, outcome, n_messages``.

    Each topic is counted with a partial aggregate before the shuffle, so
    the exchange carries at most (topics x outcomes) rows per task.
    """
    outcomes = (decode_readings(reading_messages).select("topic", "outcome")
                .unionByName(decode_alerts(alert_messages).select("topic", "outcome")))
    return outcomes.groupBy("topic", "outcome").agg(F.count(F.lit(1)).alias("n_messages"))


def ingested_table(decoded: DataFrame, valid_columns: list[str]) -> DataFrame:
    """One table holding both sides of a decode, to be partitioned by
    ``outcome``.

    Valid rows keep their typed columns; rejected rows keep the message text
    (``key``, ``value``) for inspection or replay.  Writing this single table
    parses each payload once and scans the input once.
    """
    is_valid = F.col("outcome") == P.VALID
    return decoded.select(
        *valid_columns,
        F.when(~is_valid, P.utf8_text(F.col("key"))).alias("key"),
        F.when(~is_valid, P.utf8_text(F.col("value"))).alias("value"),
        "outcome")


def write_ingested(decoded: DataFrame, valid_columns: list[str], path: str) -> None:
    """Write a decode as one Parquet table partitioned by ``outcome``:
    ``outcome=valid`` holds the typed rows, the other partitions the rejects.
    """
    (ingested_table(decoded, valid_columns)
     .write.mode("overwrite").partitionBy("outcome").parquet(path))
