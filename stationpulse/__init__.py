"""stationpulse: weather-station analytics on Apache Spark.

Two message topics feed the library: temperature readings and weather alerts,
each captured with the columns a message-log source returns (key, value,
topic, partition, offset, timestamp, timestampType).  The library decodes and
validates the JSON payloads, matches readings with alerts raised within an
hour of them, and computes running and hourly aggregates over both, in batch
over stored history or continuously with Structured Streaming.

Sub-packages:

- ``sources``    readers for message tables (batch and stream) and the
                 relational snapshot copy.
- ``functions``  column expressions: payload decoding, time buckets, text
                 rendering of results.
- ``operators``  DataFrame -> DataFrame building blocks: ingest, the
                 reading/alert interval join, aggregates, lateness.
- ``plans``      complete batch jobs over a folder of tables.
- ``streaming``  continuous jobs, their sinks and checkpoints.
"""

__version__ = "0.1.0"
