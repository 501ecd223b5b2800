"""Nearest neighbours on the sphere against comparing every two points."""

from __future__ import annotations

import math
import random

import pytest

from landfall.operators.neighbours import nearest
from landfall.plans.devices import device_neighbour_temperatures
from tests.helpers import assert_same, python_readings

SCHEMA = "id long, lat double, lon double, t double"


def distance(a, b) -> float:
    (lat, lon), (other_lat, other_lon) = (map(math.radians, p) for p in (a, b))
    found = (math.sin((lat - other_lat) / 2) ** 2
             + math.cos(lat) * math.cos(other_lat) * math.sin((lon - other_lon) / 2) ** 2)
    # One place may be written in several ways, which differ by rounding.
    return float(f"{found:.11e}") if found > 1e-25 else 0


def plain_nearest(points: dict[int, tuple], k: int) -> dict[int, list[int]]:
    return {i: [j for _, j in sorted((distance(p, q), j) for j, q in points.items() if j != i)[:k]]
            for i, p in points.items()}


def made_up_points(kind: str) -> dict[int, tuple]:
    at = random.Random(7)
    if kind == "spread":
        return {i: (at.uniform(-90, 90), at.uniform(-180, 180)) for i in range(500)}
    if kind == "poles and date line":
        poles = [(at.choice((-1, 1)) * at.uniform(89, 90), at.uniform(-180, 180)) for _ in range(60)]
        line = [(at.uniform(-1, 1), at.choice((-1, 1)) * at.uniform(179.5, 180)) for _ in range(60)]
        same = [(0.0, 180.0), (0.0, -180.0), (90.0, 10.0), (90.0, -70.0), (90.0, 180.0), (-0.0, -180.0)]
        return dict(enumerate(poles + line + same))
    if kind == "crowd":  # a third of all at one place, more close to it, and a few far away
        crowd = [(48.1, 11.5)] * 150 + [(48.1 + at.gauss(0, 1e-4), 11.5 + at.gauss(0, 1e-4)) for _ in range(250)]
        return dict(enumerate(crowd + [(at.uniform(-90, 90), at.uniform(-180, 180)) for _ in range(30)]))
    return dict(enumerate([(10.0, 20.0), (-10.0, 20.0), (0.0, 0.0)][:int(kind)]))


@pytest.mark.parametrize("kind", ["spread", "poles and date line", "crowd", "3", "1", "0"])
def test_nearest_matches_all_pairs(spark, kind):
    points = made_up_points(kind)
    found = nearest(spark.createDataFrame([(i, *p, i / 2) for i, p in points.items()], SCHEMA), "id", 5, "t").collect()
    assert {r["id"]: [n["id"] for n in r["nearest"]] for r in found} == plain_nearest(points, 5)
    assert all(n["t"] == n["id"] / 2 for r in found for n in r["nearest"])


def test_a_crowd_is_not_compared_with_itself(spark):
    """Searches meet a bounded number of places, however many points share one."""
    points = [(i, 48.1, 11.5, 1.0) for i in range(20_000)] + [(10**6 + i, 48.1 + i / 1e4, 11.5, 1.0) for i in range(2000)]
    found = nearest(spark.createDataFrame(points, SCHEMA), "id", 5, "t")
    assert [n["id"] for n in found.where("id = 19999").first()["nearest"]] == [0, 1, 2, 3, 4]
    assert found.count() == 22_000


def test_device_neighbours(spark, tables):
    temperatures, latest = {}, {}
    for r in python_readings(spark, tables):
        if r["device_id"] is None:
            continue
        if r["temperature"] is not None and not math.isnan(r["temperature"]):
            temperatures.setdefault(r["device_id"], []).append(r["temperature"])
        if r["lat"] is not None and r["lon"] is not None and -90 <= r["lat"] <= 90 and -180 <= r["lon"] <= 180:
            seen = (r["arrival"], r["partition"], r["offset"], r["lat"], r["lon"])
            latest[r["device_id"]] = max(seen, latest.get(r["device_id"], seen))
    mean = {d: sum(t) / len(t) for d, t in temperatures.items() if d in latest}
    near = plain_nearest({d: latest[d][3:] for d in mean}, 5)
    assert_same(device_neighbour_temperatures(spark, tables), [
        {"device_id": d, "avg_temperature": mean[d], "neighbours": near[d],
         "neighbour_temperature": sum(map(mean.get, near[d])) / len(near[d]) if near[d] else None} for d in mean])
