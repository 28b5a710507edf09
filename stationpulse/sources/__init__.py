"""Readers for the message tables and the relational snapshot copy."""

from stationpulse.sources.messages import (
    read_messages,
    read_table,
    stream_messages,
    table_path,
)

__all__ = ["read_messages", "read_table", "stream_messages", "table_path"]
