"""The board of stations over several arrivals, against one pass over all rows."""

from __future__ import annotations

import os

import pytest

from stationpulse.plans import status_board, streams
from stationpulse.plans.expected_sql import STATION_STATUS_SQL
from stationpulse.sources.messages import read_messages, table_path
from stationpulse.streaming import replay
from stationpulse.streaming.workspace import new_workspace
from tests.compare import assert_same, canonical, duckdb_rows, spark_rows
from tests.conftest import data_root


def test_newest_messages_win_in_any_order_of_arrival(spark, sf0001):
    ws = new_workspace(spark, "test_status_board")
    job = streams.ContinuousJob(spark, ws, {kind: ws.inbox(kind) for kind in streams.TOPIC_TABLES}, state_partitions=2)
    pieces = {kind: replay.arrival_slices(read_messages(spark, table_path(sf0001, name)), 3) for kind, name in streams.TOPIC_TABLES.items()}
    for n in 2, 0, 1:
        for kind in pieces:
            replay.release(pieces[kind][n], ws.inbox(kind))
        board = status_board.update_board(job)
    assert canonical(spark_rows(board)) == canonical(duckdb_rows(sf0001, STATION_STATUS_SQL))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_board_equals_sql(spark, tables):
    folder = os.path.join(data_root(), tables)
    assert_same(status_board.station_status_stream(spark, folder), folder, STATION_STATUS_SQL)
