"""Consolidated landings, incremental loads and product pairs on hand-made rows."""

from __future__ import annotations

import json
import math
from collections import Counter
from itertools import combinations

import pytest

from landfall.operators.pairs import shared_pairs
from landfall.plans import consolidation
from landfall.sinks.increments import IncrementalLanding
from tests.helpers import norm


def test_overlaps_count_once_and_repeats_stay(spark, scratch):
    # Made-up readings; the second landing repeats two of them and adds a location of nulls.
    a, b = {"device_id": 1, "temperature": "NaN"}, {"device_id": 2, "location": {"lat": 1.0}}
    first, second = [a, a, b, {}], [a, b, b, b, {"location": {}}, {"device_id": 3}]
    for name, rows in (("first", first), ("second", second)):
        with open(f"{scratch}/{name}.json", "w", encoding="utf-8") as out:
            json.dump(rows, out)
    spark.createDataFrame([(json.dumps(r),) for r in second], "value string").write.text(f"{scratch}/lines")
    want = Counter({(1, "nan"): 2, (2, None): 3, (3, None): 1})

    def consolidated(backfills: list[str], streams: list[str]) -> Counter:
        rows = consolidation.consolidate_landed_readings(
            spark, [f"{scratch}/{n}.json" for n in backfills], [f"{scratch}/{n}" for n in streams], f"{scratch}/out").collect()
        return Counter((r["device_id"], norm(r["temperature"])) for r in rows)

    assert consolidated(["first", "second"], []) == want
    assert consolidated(["second", "first", "first"], ["lines"]) == want  # neither order nor copies matter


def test_a_backfill_document_is_split_among_tasks(spark, scratch):
    rows = [{"device_id": i % 90, "timestamp": "2026-03-01"} for i in range(900)]  # made up
    with open(f"{scratch}/backfill.json", "w", encoding="utf-8") as out:
        out.write("[\n" + ",\n".join(map(json.dumps, rows)) + "\n]")
    settings = {"spark.sql.files.maxPartitionBytes": "2k", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        spark.sparkContext.setJobGroup("consolidation", "")
        found = consolidation.consolidate_landed_readings(spark, [f"{scratch}/backfill.json"], [], f"{scratch}/out")
        spark.sparkContext.setJobGroup("other", "")
        status = spark.sparkContext.statusTracker()
        stages = [status.getStageInfo(stage) for job in status.getJobIdsForGroup("consolidation")
                  for stage in status.getJobInfo(job).stageIds]
        assert max(stage.numTasks for stage in stages if stage) > 10
        assert Counter(r["device_id"] for r in found.collect()) == {i: 10 for i in range(90)}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_many_copies_are_written_in_parts(spark, monkeypatch):
    monkeypatch.setattr(consolidation, "COPIES", 10)
    rows = [(1, math.nan)] * 25 + [(2, None)] * 10 + [(3, 0.5)]
    landing = spark.createDataFrame(rows, "device_id int, temperature double")
    found = consolidation.largest_counts([landing, landing.where("device_id > 1")]).groupBy("device_id").count()
    assert dict(map(tuple, found.collect())) == {1: 25, 2: 10, 3: 1}


def test_incremental_runs_can_die_and_be_repeated(spark, scratch):
    table = spark.range(1, 31).selectExpr("id", "concat(' name ', id) AS name")
    landing = IncrementalLanding(spark, scratch)
    assert landing.read() is None
    assert landing.land(table.where("id <= 10"), "20260313") == 10
    # Made to look like a run that died after it had written part of its rows.
    table.where("id IN (11, 12)").write.parquet(f"{scratch}/piece=2")
    assert landing.read().count() == 10
    assert landing.land(table.where("id <= 20"), "20260314") == 10
    assert landing.land(table.where("id <= 20"), "20260314") == 0
    # Rows that the source has lost or changed since stay as they landed.
    assert landing.land(table.where("id > 5").selectExpr("id", "upper(name) AS name"), "20260315") == 10
    rows = sorted(map(tuple, landing.read().collect()))
    assert rows == sorted((f"202603{13 + (i > 10) + (i > 20)}", i, f" name {i}".upper() if i > 20 else f" name {i}")
                          for i in range(1, 31))
    assert [tuple(r)[1:] for r in landing.runs().orderBy("piece").collect()] == [
        ("20260313", 10, 10), ("20260314", 20, 10), ("20260315", 30, 10)]


@pytest.mark.parametrize("together", [500, 7])
def test_pairs_with_an_owner_of_everything(spark, together):
    held = {f"c{i}": {f"p{j}" for j in range(60) if (i * j) % 7 < 2} for i in range(1, 12)}
    held |= {"all": {f"p{j}" for j in range(80)}, "one": {"p1"}, "same": {"p1", "p79"}}
    rows = spark.createDataFrame([(c, p) for c, items in held.items() for p in items], "customer string, product string")
    want = Counter(pair for items in held.values() for pair in combinations(sorted(items), 2))
    found = {(r["first"], r["second"]): r["owners"] for r in shared_pairs(rows, "customer", "product", 3, together).collect()}
    assert found == {pair: n for pair, n in want.items() if n >= 3}
