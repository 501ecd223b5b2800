"""Structured Streaming sinks and stateful stream operators."""

from landfall.streaming.sinks import (CheckpointMismatch, check_pairing, run_stream,
                                      stream_to_files, stream_to_json, stream_to_parquet)
from landfall.streaming.stateful import (drop_retries, hourly_counts_stream, payload_quality_stream,
                                         upsert_latest)

__all__ = [
    "CheckpointMismatch", "check_pairing", "drop_retries", "hourly_counts_stream", "payload_quality_stream",
    "run_stream",
    "stream_to_files", "stream_to_json", "stream_to_parquet", "upsert_latest",
]
