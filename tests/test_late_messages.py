"""Late messages are found without shuffling the payloads of all others."""

from __future__ import annotations

from pyspark.sql import functions as F

from stationpulse.operators import lateness
from stationpulse.schemas import MESSAGE_SCHEMA

DAY = 86_400


def test_only_messages_that_may_be_late_are_shuffled(spark, capsys):
    # Made up for this test: three blocks of offsets, a second apart, and four messages from long before.
    last = 3 * lateness.BLOCK_OFFSETS - 1
    behind = {0: 2 * DAY, 5: 3 * DAY, lateness.BLOCK_OFFSETS: 2 * DAY, last: 2 * DAY}
    back = F.coalesce(F.create_map(*(F.lit(x) for pair in behind.items() for x in pair))[F.col("id")], F.lit(0))
    columns = {"key": F.lit("7").cast("binary"), "value": F.lit("{}").cast("binary"), "topic": F.lit("t"),
               "partition": F.lit(0), "offset": F.col("id"),
               "timestamp": F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") - back), "timestampType": F.lit(0)}
    messages = spark.range(last + 1).select(*(columns[name].alias(name) for name in MESSAGE_SCHEMA.fieldNames()))

    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        late = lateness.late_messages(messages)
        # The first message has none before it.
        assert sorted(row["offset"] for row in late.collect()) == [5, lateness.BLOCK_OFFSETS, last]
        late.explain()
    finally:
        spark.conf.set(threshold, before)
    assert "BroadcastHashJoin" in capsys.readouterr().out
