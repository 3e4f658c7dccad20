"""Structured Streaming monitors and ingestion jobs."""

from tapflow.streaming.jobs import (
    active_query,
    auth_outcome_stream,
    clearing_status_stream,
    denylist_state_stream,
    stream_table,
    tap_stream_dedup,
    temp_fail_stream,
)

__all__ = [
    "active_query",
    "auth_outcome_stream",
    "clearing_status_stream",
    "denylist_state_stream",
    "stream_table",
    "tap_stream_dedup",
    "temp_fail_stream",
]
