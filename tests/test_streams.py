"""Streaming jobs: restarts, checkpoints and stateful operators against batch results."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from landfall.operators.changes import VersionedTable
from landfall.plans import readings as R
from landfall.plans import streams as S
from landfall.schemas import ENVELOPE
from landfall.sources.topic import TopicSource
from landfall.streaming.sinks import CheckpointMismatch
from tests.helpers import assert_same, python_readings

FIELDS = ["device_id", "temperature", "humidity", "timestamp", "lat", "lon"]
CUT = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)


def _deliver_in_two(spark, data, folder):
    m = R.messages(spark, data)
    first = m.where(F.col("timestamp") < F.lit(CUT))
    second = m.where(F.col("timestamp") >= F.lit(CUT))
    return (lambda: first.write.mode("append").parquet(folder),
            lambda: second.write.mode("append").parquet(folder))


@pytest.fixture(scope="module")
def py_sf(spark, sf01):
    return python_readings(spark, sf01)


def test_landing_stream_restart_exactly_once(spark, sf01, py_sf, scratch):
    folder, root = f"{scratch}/topic", f"{scratch}/lake"
    first, second = _deliver_in_two(spark, sf01, folder)
    source = TopicSource("iot_data", path=folder)
    first()
    q = S.land_topic_stream(spark, source, root, "json")
    q.processAllAvailable()
    q.stop()
    second()
    q = S.land_topic_stream(spark, source, root, "json")
    q.processAllAvailable()
    q.stop()
    assert_same(S.read_landed(spark, root, "json"), [{f: r[f] for f in FIELDS} for r in py_sf])
    # A fresh checkpoint on the used sink is refused rather than skipping batches.
    with pytest.raises(CheckpointMismatch):
        from landfall.streaming.sinks import check_pairing
        check_pairing(spark, f"{root}/iot_data", f"{scratch}/other-checkpoint")


def test_drain_twice_adds_nothing(spark, tables, scratch):
    root = f"{scratch}/lake"
    for _ in range(2):
        S.land_topic_stream(spark, S.topic_stream_source(tables), root, "json", trigger="availableNow") \
            .awaitTermination()
    py = python_readings(spark, tables)
    assert_same(S.read_landed(spark, root, "json"), [{f: r[f] for f in FIELDS} for r in py])


def test_parquet_sink_is_independent(spark, sf01, py_sf, scratch):
    got = S.land_topic_stream_parquet(spark, sf01, root=scratch)
    assert_same(got, [{f: r[f] for f in FIELDS} for r in py_sf])


def test_stream_dedup_matches_rule(spark, sf01, py_sf, scratch):
    horizon = dt.timedelta(minutes=10)
    by_key = {}
    for r in py_sf:
        if r["value"] is not None:
            by_key.setdefault((r["partition"], bytes(r["value"])), []).append(r)
    dropped = set()
    for rs in by_key.values():
        for r in rs:
            if any(o["offset"] < r["offset"] and abs(o["arrival"] - r["arrival"]) <= horizon for o in rs):
                dropped.add((r["partition"], r["offset"]))
    want = [{"partition": r["partition"], "offset": r["offset"],
             "value_text": None if r["value"] is None else bytes(r["value"]).decode("utf-8", "replace")}
            for r in py_sf if (r["partition"], r["offset"]) not in dropped]
    assert_same(S.stream_dedup_messages(spark, sf01, root=scratch), want)


def test_hourly_counts_stream_equals_batch_when_in_order(spark, sf01, scratch):
    folder, root = f"{scratch}/topic", f"{scratch}/lake"
    first, second = _deliver_in_two(spark, sf01, folder)
    first()
    q = S.start_hourly_counts(spark, TopicSource("iot_data", path=folder), root)
    q.processAllAvailable()
    q.stop()
    second()
    q = S.start_hourly_counts(spark, TopicSource("iot_data", path=folder), root)
    q.processAllAvailable()
    # Later messages with no payload advance the watermark; the second one's
    # batch applies it and closes the last windows.
    last = R.messages(spark, sf01).agg(F.max("timestamp")).first()[0]
    for step in (1, 2):
        tick = spark.createDataFrame([(None, None, "iot_data", 0, 10**15 + step, last + dt.timedelta(hours=2), 0)],
                                     "key binary, value binary, topic string, partition int, offset bigint, "
                                     "timestamp timestamp, timestampType int")
        tick.write.mode("append").parquet(folder)
        q.processAllAvailable()
    q.stop()
    got = spark.read.parquet(f"{root}/hourly_counts")
    assert_same(got, [r.asDict() for r in R.device_hourly_counts(spark, sf01).collect()])


def test_latest_upsert_equals_batch_and_replay_is_harmless(spark, sf01, scratch):
    got = S.stream_device_latest_upsert(spark, sf01, root=scratch)
    want = [r.asDict() for r in R.device_latest_reading(spark, sf01).collect()]
    assert_same(got, want)
    table = VersionedTable(spark, f"{scratch}/device_state")
    before = table.versions()
    from landfall.streaming.stateful import upsert_latest
    newer = (F.struct("n_last_seen", "n_partition", "n_offset")
             > F.struct("o_last_seen", "o_partition", "o_offset"))
    merge = upsert_latest(table, "device_id", lambda b: R.latest_per_device(b).select(*R.LATEST_COLUMNS), newer)
    batch = R.readings(spark, sf01)
    merge(batch, before[-1] - 1)
    assert table.versions() == before
    assert_same(table.read().select(*R.LATEST_COLUMNS), want)


def test_upsert_keeps_the_newest_reading_when_an_older_delivery_follows(spark, scratch):
    def deliver(partition, readings):
        # Made-up readings of (device, hour, temperature).
        rows = [(None, f'{{"device_id": {d}, "temperature": {t}}}'.encode(), "iot_data", partition, i,
                 dt.datetime(2026, 3, 1, hour, tzinfo=dt.timezone.utc), 0) for i, (d, hour, t) in enumerate(readings)]
        spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                    "timestamp timestamp, timestampType int").write.mode("append").parquet(folder)
        q = S.start_latest_upsert(spark, TopicSource("iot_data", path=folder), scratch)
        q.processAllAvailable()
        q.stop()
    folder = f"{scratch}/topic"
    deliver(0, [(1, 12, 25.0), (2, 8, 21.0)])
    deliver(1, [(1, 9, 29.0), (2, 10, 22.0), (3, 1, 23.0)])
    state = VersionedTable(spark, f"{scratch}/device_state").read()
    assert {r["device_id"]: r["temperature"] for r in state.collect()} == {1: 25.0, 2: 22.0, 3: 23.0}


def test_late_routing(spark, sf01, py_sf, scratch):
    got = S.stream_late_reading_quarantine(spark, sf01, root=scratch)
    late = {(r["partition"], r["offset"]) for r in R.late_readings(spark, sf01).collect()}
    want = [{"partition": r["partition"], "offset": r["offset"], "device_id": r["device_id"],
             "sink": "late" if (r["partition"], r["offset"]) in late else "main"} for r in py_sf]
    assert_same(got, want)


def test_stream_dedup_hot_value(spark, scratch):
    # Made-up messages: one payload repeated very often, times stepping back and
    # repeats just inside and just outside the ten-minute horizon, in two deliveries.
    import random
    rnd = random.Random(5)
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows, t = [], 0.0
    for off in range(3000):
        t += rnd.choice([1, 30, 200, 590, 601, 700]) - (90 if rnd.random() < 0.1 else 0)
        value = b"hot" if rnd.random() < 0.6 else rnd.choice([b"a", b"b", None])
        rows.append((None, value, "iot_data", off % 2, off, base + dt.timedelta(seconds=t), 0))
    schema = ("key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
              "timestampType int")
    folder = f"{scratch}/topic"
    spark.createDataFrame(rows[:1500], schema).write.parquet(folder)
    source = TopicSource("iot_data", path=folder)
    root = f"{scratch}/out"
    from landfall.streaming.sinks import stream_to_files
    from landfall.streaming.stateful import drop_retries
    from landfall.sources.topic import read_topic_stream
    q = stream_to_files(drop_retries(read_topic_stream(spark, source)), "parquet", f"{root}/m", f"{root}/c")
    q.processAllAvailable()
    q.stop()
    # Restart on the same checkpoint: the remembered values come back from state.
    spark.createDataFrame(rows[1500:], schema).write.mode("append").parquet(folder)
    q = stream_to_files(drop_retries(read_topic_stream(spark, source)), "parquet", f"{root}/m", f"{root}/c")
    q.processAllAvailable()
    q.stop()
    horizon = dt.timedelta(minutes=10)
    want = []
    for r in rows:
        if r[1] is None or not any(o[3] == r[3] and o[1] == r[1] and o[4] < r[4] and abs(o[5] - r[5]) <= horizon
                                   for o in rows):
            want.append({"partition": r[3], "offset": r[4]})
    got = spark.read.parquet(f"{root}/m").select("partition", "offset")
    assert_same(got, want)


def test_uncommitted_files_do_not_show(spark, sf01, py_sf, scratch):
    root = f"{scratch}/lake"
    S.land_topic_stream(spark, S.topic_stream_source(sf01), root, "json", trigger="availableNow").awaitTermination()
    # A made-up part file, as left by a batch that failed before its commit.
    stray = f"{root}/iot_data/dt=20260301/part-99999-uncommitted.json"
    with open(stray, "w", encoding="utf-8") as fh:
        fh.write('{"device_id": 123456, "temperature": 1.0}\n')
    assert S.read_landed(spark, root, "json").count() == len(py_sf)


def test_two_sinks_run_independently(spark, sf01, py_sf, scratch):
    source = S.topic_stream_source(sf01)
    json_q = S.land_topic_stream(spark, source, scratch, "json")
    parquet_q = S.land_topic_stream(spark, source, scratch, "parquet")
    json_q.stop()
    parquet_q.processAllAvailable()
    parquet_q.stop()
    want = [{f: r[f] for f in FIELDS} for r in py_sf]
    assert_same(S.read_landed(spark, scratch, "parquet"), want)
    # The stopped sink holds whole committed batches only: nothing, or everything.
    assert S.read_landed(spark, scratch, "json").count() in (0, len(want))


def test_stream_dedup_reads_a_backlog_in_batches(spark, scratch):
    # Made-up messages: the same payload in three files, delivered in offset order a minute apart.
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    folder = f"{scratch}/topic"
    for i in range(3):
        row = (None, b"same", "iot_data", 0, i, base + dt.timedelta(minutes=i), 0)
        spark.createDataFrame([row], ENVELOPE).coalesce(1).write.mode("append").parquet(folder)
    kept = S.stream_dedup_messages(spark, scratch, f"{scratch}/out", TopicSource("iot_data", path=folder), max_per_trigger=1)
    assert [r["offset"] for r in kept.collect()] == [0]
    assert {p.name for p in Path(f"{scratch}/out/checkpoints/dedup/offsets").glob("[0-9]*")} == {"0", "1", "2"}


def test_stream_dedup_keeps_a_lagging_partition(spark, scratch):
    # Made-up messages: partition 1 runs an hour behind partition 0 and is delivered after it.
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    ahead = [(None, f"m{i % 5}".encode(), "iot_data", 0, i, base + dt.timedelta(minutes=60 + i), 0)
             for i in range(40)]
    behind = [(None, f"m{i % 5}".encode(), "iot_data", 1, i, base + dt.timedelta(minutes=i * 3), 0)
              for i in range(40)]
    schema = ("key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
              "timestampType int")
    folder = f"{scratch}/topic"
    from landfall.sources.topic import read_topic_stream
    from landfall.streaming.sinks import stream_to_files
    from landfall.streaming.stateful import drop_retries
    spark.createDataFrame(ahead, schema).write.parquet(folder)
    source = TopicSource("iot_data", path=folder)
    q = stream_to_files(drop_retries(read_topic_stream(spark, source)), "parquet", f"{scratch}/m", f"{scratch}/c")
    q.processAllAvailable()
    spark.createDataFrame(behind, schema).write.mode("append").parquet(folder)
    q.processAllAvailable()
    q.stop()
    rows = ahead + behind
    horizon = dt.timedelta(minutes=10)
    want = [{"partition": r[3], "offset": r[4]} for r in rows
            if not any(o[3] == r[3] and o[1] == r[1] and o[4] < r[4] and abs(o[5] - r[5]) <= horizon
                       for o in rows)]
    assert {w["partition"] for w in want} == {0, 1}
    assert_same(spark.read.parquet(f"{scratch}/m").select("partition", "offset"), want)
