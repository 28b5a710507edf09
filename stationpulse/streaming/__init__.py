"""Continuous jobs with Structured Streaming.

A continuous job is a chain of streaming queries joined by tables, each
query with its own checkpoint:

1. *ingest*: a topic -> decoded rows, written by the exactly-once file
   sink as one table partitioned by outcome (valid rows and rejects);
2. *pairs*: valid readings joined with valid alerts within the tolerance,
   with 24-hour watermarks on both inputs bounding the join state,
   appended by the file sink;
3. *aggregates*: a running or hourly aggregate of valid rows or pairs in
   update mode, each change published as a key/value message to a feed.

Spark does not run an aggregate after a stream-stream join in one query,
which is why the pairs get a table of their own.  Every stage resumes from
its checkpoint; the file sink's log makes stages 1 and 2 exactly-once, and a
ledger beside the feed says which micro-batches of stage 3 are published.
"""
