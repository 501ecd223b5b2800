"""Appending streams to files, with checkpoints that belong to their sink.

A file sink records committed batches in ``<path>/_spark_metadata``;
readers that go through that log never see files of uncommitted batches.
The checkpoint and the sink log must stay a pair: a fresh checkpoint on an
old sink makes Spark skip batch ids already in the log and silently lose
data, so :func:`check_pairing` refuses such a start.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from landfall import paths
from landfall.functions.encode import json_write_options

MARKER = "_landfall_sink"


class CheckpointMismatch(RuntimeError):
    """The checkpoint does not belong to the sink it is started with."""


def _visible(names: list[str]) -> list[str]:
    return [n for n in names if not n.startswith(".") and not n.startswith("_")]


def check_pairing(spark, sink_path: str, checkpoint: str) -> None:
    """Refuse a checkpoint/sink pair that does not belong together; record new pairs."""
    sink_path = sink_path.rstrip("/")
    recorded = paths.read_text(spark, f"{checkpoint}/{MARKER}")
    progress = _visible(paths.list_names(spark, f"{checkpoint}/commits"))
    sink_log = _visible(paths.list_names(spark, f"{sink_path}/_spark_metadata"))
    if recorded is not None and recorded.strip() != sink_path:
        raise CheckpointMismatch(f"checkpoint {checkpoint} belongs to {recorded.strip()}, not {sink_path}")
    # A stop between the sink's first commit and the checkpoint's leaves a batch that the restart repeats.
    first_batch = (recorded is not None and sink_log == ["0"]
                   and "0" in paths.list_names(spark, f"{checkpoint}/offsets"))
    if sink_log and not progress and not first_batch:
        raise CheckpointMismatch(f"sink {sink_path} has committed batches but checkpoint {checkpoint} "
                                 "has none; a fresh checkpoint would skip them")
    if progress and not sink_log:
        raise CheckpointMismatch(f"checkpoint {checkpoint} has progress but sink {sink_path} has no log")
    if recorded is None:
        paths.write_text(spark, f"{checkpoint}/{MARKER}", sink_path)


def _trigger(writer, trigger):
    if trigger is None:
        return writer
    if trigger == "availableNow":
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


def stream_to_files(df: DataFrame, fmt: str, path: str, checkpoint: str,
                    partition_by: tuple[str, ...] = (), trigger: str | None = None,
                    options: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Append a stream to ``path`` as ``fmt`` files, with progress at ``checkpoint``.

    ``trigger`` is None (Spark's default: next batch as soon as the last
    ends), ``"availableNow"`` (process what exists, then stop), ``"once"``,
    or an interval such as ``"30 seconds"``.
    """
    check_pairing(df.sparkSession, path, checkpoint)
    writer = (df.writeStream.format(fmt).outputMode("append").option("path", path)
              .option("checkpointLocation", checkpoint).options(**(options or {})))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start()


def stream_to_json(df: DataFrame, path: str, checkpoint: str, partition_by: tuple[str, ...] = (),
                   trigger: str | None = None) -> StreamingQuery:
    """Append each micro-batch as JSON Lines (null fields omitted, exact timestamps)."""
    return stream_to_files(df, "json", path, checkpoint, partition_by, trigger, json_write_options())


def stream_to_parquet(df: DataFrame, path: str, checkpoint: str, partition_by: tuple[str, ...] = (),
                      trigger: str | None = "30 seconds") -> StreamingQuery:
    """Append micro-batches as Parquet on a timed trigger (30 seconds by default)."""
    return stream_to_files(df, "parquet", path, checkpoint, partition_by, trigger)


def run_stream(*queries: StreamingQuery, timeout: float | None = None) -> None:
    """Wait until all queries end, one fails or ``timeout`` seconds have passed in all, then stop them.

    A failure in any query is raised after all are stopped.
    """
    end = None if timeout is None else time.monotonic() + timeout
    try:
        while any(q.isActive for q in queries) and not any(q.exception() for q in queries):
            left = 0.2 if end is None else min(0.2, end - time.monotonic())
            if left <= 0:
                break
            time.sleep(left)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name or q.id} failed: {q.exception()}")
