"""Schemas of the message tables and of the typed records decoded from them."""

from __future__ import annotations

from pyspark.sql import types as T

# A captured message, with the columns a message-log source returns.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

READING_COLUMNS = ["station", "ts", "temperature", "location", "partition", "offset"]
ALERT_COLUMNS = ["station", "ts", "type", "location", "partition", "offset"]
PAIR_COLUMNS = ["station", "ts", "type", "temperature", "location"]
REJECT_COLUMNS = ["partition", "offset", "key", "value", "reason"]

READING_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("temperature", T.IntegerType()),
    T.StructField("location", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])

ALERT_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("type", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])

PAIR_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("type", T.StringType()),
    T.StructField("temperature", T.IntegerType()),
    T.StructField("location", T.StringType()),
])

COUNTRY_SCHEMA = T.StructType([
    T.StructField("country_id", T.IntegerType()),
    T.StructField("country_name", T.StringType()),
])

# Topic names the producers use.
READINGS_TOPIC = "station-readings"
ALERTS_TOPIC = "station-alerts"
