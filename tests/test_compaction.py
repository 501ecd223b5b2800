"""Compaction of a stream's landing: file counts, late readings, uncommitted files and repeated runs."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from landfall.plans.compaction import LANDED, compact_landed_readings, land_placed_readings
from landfall.schemas import ENVELOPE
from landfall.sinks.compaction import CompactedLanding
from landfall.sources.topic import TopicSource


def land(spark, root: str, days: dict[int, list[int]]) -> None:
    """Deliver and land made-up messages, given as offsets by day of March, in one batch."""
    rows = [(None, f'{{"device_id": {o}, "temperature": NaN}}'.encode() if o % 2 else None, "iot_data", 0, o,
             dt.datetime(2026, 3, day, 12, tzinfo=dt.timezone.utc), 0) for day, offsets in days.items() for o in offsets]
    spark.createDataFrame(rows, ENVELOPE).repartition(3).write.mode("append").parquet(f"{root}/topic")
    land_placed_readings(spark, TopicSource("iot_data", path=f"{root}/topic"), root, "availableNow").awaitTermination()


def state(df) -> dict[int, tuple[str, bool]]:
    rows = df.collect()
    assert len({r["offset"] for r in rows}) == len(rows)
    assert all(r["device_id"] == (r["offset"] if r["offset"] % 2 else None) for r in rows)
    return {r["offset"]: (r["dt"][-2:], r["compacted"]) for r in rows}


def parquet_files(root: str, day: int) -> dict[str, float]:
    return {str(f): f.stat().st_mtime for f in Path(root, "compacted").glob(f"v=*/dt=202603{day:02}/*.parquet")}


@pytest.mark.parametrize("files", [1, 3])
def test_days_are_compacted_once_and_take_in_late_readings(spark, scratch, files):
    land(spark, scratch, {1: range(40), 2: range(40, 50)})
    land(spark, scratch, {2: range(50, 60), 3: range(60, 70)})
    want = {o: ("01" if o < 40 else "02" if o < 60 else "03", o < 60) for o in range(70)}
    assert state(compact_landed_readings(spark, scratch, files)) == want
    first, second = parquet_files(scratch, 1), parquet_files(scratch, 2)
    assert 1 <= len(first) <= files and 1 <= len(second) <= files and not parquet_files(scratch, 3)
    assert state(compact_landed_readings(spark, scratch, files)) == want
    assert (parquet_files(scratch, 1), parquet_files(scratch, 2)) == (first, second)
    # Late readings of a finished day wait for the next run; other days keep their files.
    land(spark, scratch, {1: [100, 101], 3: [102]})
    landing = CompactedLanding(spark, f"{scratch}/landed", f"{scratch}/compacted", LANDED)
    assert state(landing.read()) == want | {102: ("03", False)}
    assert landing.compact(files) == ["20260301"]
    assert state(landing.read()) == want | {100: ("01", True), 101: ("01", True), 102: ("03", False)}
    assert parquet_files(scratch, 2) == second


def test_uncommitted_files_and_a_dead_run_change_nothing(spark, scratch):
    land(spark, scratch, {1: range(10), 2: range(10, 20)})
    some = spark.read.schema(LANDED).json(f"{scratch}/landed").where("offset < 5")
    # Made to look like a batch that never committed, and like a compaction that died before it published.
    some.write.mode("append").partitionBy("dt").json(f"{scratch}/landed")
    some.write.partitionBy("dt").parquet(f"{scratch}/compacted/v=1")
    assert state(compact_landed_readings(spark, scratch)) == {o: ("01", True) if o < 10 else ("02", False) for o in range(20)}


def test_a_delivery_in_one_file_is_landed_by_many_tasks(spark, scratch):
    rows = [(None, b"{}", "iot_data", 0, o, dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), 0) for o in range(60)]
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.parquet(f"{scratch}/topic")
    source = TopicSource("iot_data", path=f"{scratch}/topic")
    land_placed_readings(spark, source, scratch, "availableNow", min_partitions=6).awaitTermination()
    assert len(list(Path(scratch, "landed", "dt=20260301").glob("*.json"))) == 6
    assert spark.read.schema(LANDED).json(f"{scratch}/landed").count() == 60


def test_a_landing_of_one_day_stays_as_it_is(spark, scratch):
    land(spark, scratch, {1: range(4)})
    assert state(compact_landed_readings(spark, scratch)) == {o: ("01", False) for o in range(4)}
