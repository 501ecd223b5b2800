"""Stateful stream operators: retry removal, late-tolerant windows and upserts."""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from landfall.operators.changes import VersionedTable, upsert

_RETRY_OUT = "topic string, partition int, offset bigint, timestamp timestamp, value binary, _ms bigint"
_RETRY_STATE = "values array<binary>, times array<bigint>"


def _retry_filter(horizon_ms: int, slack_ms: int):
    """Group function: drop rows repeating a lower-offset value within the horizon.

    Rows of one topic partition arrive in offset order (batch after batch,
    and sorted within a batch), so every remembered entry has a lower offset
    and a row repeats one exactly when some remembered time of the same value
    lies within the horizon.  Each value keeps its distinct times sorted, so
    the check is a binary search even when one value repeats very often.
    Times older than the group's newest time by more than the horizon plus
    ``slack_ms`` (room for out-of-order times) are forgotten.
    """
    def fn(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen: dict[bytes, list[int]] = {}
        if state.exists:
            values, times = state.get
            for v, t in zip(values, times):
                seen.setdefault(bytes(v), []).append(int(t))
            for ts in seen.values():
                ts.sort()
        new = pd.concat(list(batches), ignore_index=True).sort_values("offset", kind="stable")
        keep = []
        for v, ms in zip(new["value"].tolist(), new["_ms"].tolist()):
            ts = seen.setdefault(bytes(v), [])
            i = bisect.bisect_left(ts, ms - horizon_ms)
            keep.append(not (i < len(ts) and ts[i] <= ms + horizon_ms))
            j = bisect.bisect_left(ts, ms)
            if j == len(ts) or ts[j] != ms:
                ts.insert(j, ms)
        newest = max(ts[-1] for ts in seen.values() if ts)
        floor = newest - horizon_ms - slack_ms
        kept = [(v, t) for v, ts in seen.items() for t in ts[bisect.bisect_left(ts, floor):]]
        state.update(([v for v, _ in kept], [t for _, t in kept]))
        out = new[keep]
        if len(out):
            yield out[["topic", "partition", "offset", "timestamp", "value", "_ms"]]
    return fn


def drop_retries(messages: DataFrame, horizon_ms: int = 600_000, slack_ms: int | None = None,
                 buckets: int = 64) -> DataFrame:
    """Drop producer retries from a message stream.

    A message is dropped when an earlier-offset message of the same topic
    partition has byte-identical, non-null value and a timestamp at most
    ``horizon_ms`` away.  Values are hashed into ``buckets`` per partition;
    each bucket's state holds only the (value, time) entries that a later
    message of its partition could still repeat, pruned whenever the bucket
    receives data, so state is bounded by partitions x buckets x one horizon
    of entries.  No message is ever discarded for being late: the state
    follows each group's own event times rather than a global watermark, so
    a partition that lags the others loses nothing.  Null values pass
    through untouched.
    """
    slack = horizon_ms if slack_ms is None else slack_ms
    m = messages.select("topic", "partition", "offset", "timestamp", "value",
                        F.unix_millis("timestamp").alias("_ms"))
    stateful = (m.where(F.col("value").isNotNull())
                .withColumn("_b", F.pmod(F.xxhash64("value"), F.lit(buckets)))
                .groupBy("topic", "partition", "_b")
                .applyInPandasWithState(_retry_filter(horizon_ms, slack), _RETRY_OUT, _RETRY_STATE,
                                        "append", GroupStateTimeout.NoTimeout))
    return stateful.unionByName(m.where(F.col("value").isNull())).drop("_ms")


def hourly_counts_stream(readings: DataFrame, lateness: str = "10 minutes",
                         clean_temperature=None) -> DataFrame:
    """Per device and hour of arrival: readings and mean temperature, emitted once each window closes.

    ``readings`` is a decoded stream with an ``arrival`` column (all
    messages, so that every message advances the watermark).  Messages more
    than ``lateness`` behind the newest arrival already processed may be
    dropped; every other reading is counted once.
    """
    t = F.col("temperature")
    temp = clean_temperature if clean_temperature is not None else F.when(~F.isnan(t), t)
    # Messages without a device are aggregated too and dropped afterwards by a
    # condition on an aggregate.  A filter on the device itself would be pushed
    # below the watermark, and those messages would no longer advance event time.
    return (readings.withWatermark("arrival", lateness)
            .groupBy("device_id", F.window("arrival", "1 hour").alias("w"))
            .agg(F.count("*").alias("readings"), F.avg(temp).alias("avg_temperature"),
                 F.count("device_id").alias("_devices"))
            .where(F.col("_devices") > 0)
            .select("device_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "readings", "avg_temperature"))


def payload_quality_stream(decoded: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Per UTC arrival day: messages, empty, undecodable, partly and fully decoded payloads.

    ``decoded`` is a decoded message stream that kept its ``value``.  Days
    are event-time windows on ``arrival``, emitted once each closes.
    """
    fields = ["device_id", "temperature", "humidity", "timestamp", "lat", "lon"]
    nulls = sum((F.col(c).isNull().cast("int") for c in fields), F.lit(0))
    empty = F.col("value").isNull() | (F.length("value") == 0)
    counted = (decoded.withWatermark("arrival", lateness)
               .withColumn("_nulls", nulls)
               .groupBy(F.window("arrival", "1 day").alias("w"))
               .agg(F.count("*").alias("messages"),
                    F.count_if(empty).alias("empty_payloads"),
                    F.count_if(~empty & (F.col("_nulls") == 6)).alias("undecodable"),
                    F.count_if(~empty & (F.col("_nulls") > 0) & (F.col("_nulls") < 6)).alias("partial"),
                    F.count_if(~empty & (F.col("_nulls") == 0)).alias("complete")))
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("w.start")) / 86_400_000_000).cast("int"))
    return counted.select(day.alias("day"), "messages", "empty_payloads", "undecodable", "partial", "complete")


def upsert_latest(table: VersionedTable, key: str, latest_of, newer, keep: int = 3):
    """A ``foreachBatch`` function merging each micro-batch into ``table`` by ``key``.

    ``latest_of`` reduces a batch to one row per key; ``newer`` decides
    whether a batch row replaces the stored one.  Batch ``n`` writes version
    ``n + 1`` from the newest version at or below ``n``, so a replayed batch
    rewrites the same version with the same rows.  Versions this query wrote
    are pruned to the newest ``keep``, enough for a replay to find its base.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        latest = latest_of(batch)
        merged = upsert(table.read(batch_id), latest, key, newer)
        table.write(merged, batch_id + 1)
        table.prune(keep)
    return merge
