"""Writers: dated snapshots, day partitions, JSON arrays and topics."""

from landfall.sinks.json_array import write_json_array
from landfall.sinks.snapshots import (snapshot_path, write_day, write_days,
                                      write_json_snapshot, write_parquet_snapshot)
from landfall.sinks.topic import stream_to_topic, topic_records, write_topic

__all__ = [
    "snapshot_path", "stream_to_topic", "topic_records", "write_day", "write_days", "write_json_array",
    "write_json_snapshot", "write_parquet_snapshot", "write_topic",
]
