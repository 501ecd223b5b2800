"""Hourly series, the demand forecast and published streams, against plain Python and on hand-made rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from landfall.plans import devices, streams
from landfall.plans import readings as R
from landfall.sources.topic import TopicSource
from tests.helpers import assert_same, python_readings

HOUR = dt.timedelta(hours=1)


def plain_series(rows) -> list[dict]:
    by_hour: dict[int, dict] = {}
    for r in rows:
        if r["device_id"] is not None and r["temperature"] is not None and not math.isnan(r["temperature"]):
            hour = r["arrival"].replace(minute=0, second=0, microsecond=0)
            by_hour.setdefault(r["device_id"], {}).setdefault(hour, []).append(r["temperature"])
    found = []
    for device, hours in by_hour.items():
        known = sorted(hours)
        for at, following in zip(known, [*known[1:], known[-1] + HOUR]):
            first = sum(hours[at]) / len(hours[at])
            last = sum(hours.get(following, [first])) / len(hours.get(following, [first]))
            for i in range((following - at) // HOUR):
                found.append({"device_id": device, "hour": at + i * HOUR, "readings": 0 if i else len(hours[at]),
                              "temperature": first + (last - first) * (i * HOUR) / (following - at)})
    return found


def test_hourly_series(spark, tables):
    found, want = ({(r["device_id"], r["hour"].replace(tzinfo=None)): (r["readings"], r["temperature"]) for r in rows} for rows in (
        devices.device_hourly_series_filled(spark, tables).collect(), plain_series(python_readings(spark, tables))))
    assert found.keys() == want.keys()
    assert all(found[k][0] == want[k][0] and math.isclose(found[k][1], want[k][1]) for k in want)


def test_long_holes_are_filled(spark):
    # Made-up readings: a hole of 1,000 hours, and a device with a single one.
    start = dt.datetime(2026, 3, 1, 5, 59, tzinfo=dt.timezone.utc)
    rows = [(1, start, 10.0), (1, start + 1001 * HOUR, 20.0), (1, start + 1001 * HOUR, 22.0), (2, start, 5.0), (3, start, math.nan)]
    found = devices.fill_hours(spark.createDataFrame(rows, "device_id int, arrival timestamp, temperature double"))
    assert_same(found, plain_series([dict(zip(("device_id", "arrival", "temperature"), r)) for r in rows]))
    assert found.count() == 1003


def squared_errors(df) -> tuple[float, float]:
    rows = df.collect()
    assert all(r["forecast_units"] >= 0 for r in rows)
    return tuple(sum((r[c] - r["actual_units"]) ** 2 for r in rows) for c in ("forecast_units", "last_week_units"))


def test_published_stream_resumes(spark, tables, scratch):
    def run(folder: str) -> None:
        query = streams.start_publishing(spark, TopicSource("iot_data", path=folder), scratch)
        query.processAllAvailable()
        query.stop()

    messages = R.messages(spark, tables, decoding=False)
    for half in (F.col("offset") % 2 == 0, F.col("offset") % 2 == 1):
        messages.where(half).write.mode("append").parquet(f"{scratch}/topic")
        run(f"{scratch}/topic")
    fields = ["device_id", "temperature", "humidity", "timestamp", "lat", "lon"]
    want = [{"key": None, "topic": "iot_data", **{f: r[f] for f in fields}} for r in python_readings(spark, tables)
            if r["device_id"] is not None]
    assert_same(streams.read_published(spark, scratch), want)
    assert streams.stream_publish_readings(spark, tables).count() == len(want)
