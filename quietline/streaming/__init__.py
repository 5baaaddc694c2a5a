"""Structured Streaming versions of the daily usage roll-up."""

from quietline.streaming.usage_stream import (
    StreamTables,
    read_usage_stream,
    run_load_monitor_stream,
    run_usage_stream,
)

__all__ = ["StreamTables", "read_usage_stream", "run_load_monitor_stream", "run_usage_stream"]
