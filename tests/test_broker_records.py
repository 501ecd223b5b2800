"""Erasing brokers from landed snapshots, and merging their repeated registrations."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from landfall.plans import brokers as B
from landfall.sinks import erasure
from landfall.sinks.snapshots import write_json_snapshot

DAYS = ("20260312", "20260313", "20260314", "20260315")


def _files(root: str, day: str) -> dict[str, str]:
    return {path: open(path, encoding="utf-8").read() for path in sorted(glob.glob(f"{root}/mysql_data/{day}.json/part-*"))}


@pytest.fixture()
def landed(spark, scratch):
    """Made-up brokers on four days; only the first holds nobody who asks for erasure, the third nobody else."""
    def land(day, *rows):
        df = spark.createDataFrame([(i, f"N {i}", email, None, "DE", dt.datetime(2026, 3, 1, 1, 2, 3, i))
                                    for i, email in rows],
                                   "id bigint, name string, email string, phone string, country string, joined_at timestamp_ntz")
        write_json_snapshot(df, scratch, "mysql_data", day)
    land(DAYS[0], (1, "a@x.org"), (2, None))
    land(DAYS[1], (1, "a@x.org"), (3, " Gone@x.org"), (4, "also@x.org"), (5, ""))
    land(DAYS[2], (3, "gone@X.org "))
    land(DAYS[3], (6, "gone@x.org"), (7, "stays@x.org"))
    return scratch


@pytest.fixture()
def requests(spark):
    return spark.createDataFrame([("GONE@x.org",), (" also@x.org",), ("unknown@x.org",), (None,), ("",)], "email string")


LEFT = {(DAYS[0], 1), (DAYS[0], 2), (DAYS[1], 1), (DAYS[1], 5), (DAYS[3], 7)}


def _ids(spark, root):
    return {(r["dt"], r["id"]) for r in B.read_snapshots(spark, root).collect()}


def test_erasure_replaces_only_days_that_hold_a_match(spark, landed, requests):
    before = {day: _files(landed, day) for day in DAYS}
    assert B.erase_brokers(spark, landed, requests) == {DAYS[1]: 2, DAYS[2]: 1, DAYS[3]: 1}
    after = {day: _files(landed, day) for day in DAYS}
    assert after[DAYS[0]] == before[DAYS[0]]
    assert _ids(spark, landed) == LEFT
    assert os.path.isdir(f"{landed}/mysql_data/{DAYS[2]}.json") and not "".join(after[DAYS[2]].values())
    lines = lambda files: {line for text in files.values() for line in text.split("\n") if line}
    assert all(lines(after[day]) <= lines(before[day]) for day in DAYS)
    # No file anywhere under the root holds an erased address, nor are copies of the others left behind.
    texts = [open(path, "rb").read().lower() for path in glob.glob(f"{landed}/**/part-*", recursive=True)]
    assert not any(b"gone@" in text or b"also@" in text for text in texts)
    assert sum(text.count(b"stays@") for text in texts) == 1
    assert B.erase_brokers(spark, landed, requests) == {}
    assert {day: _files(landed, day) for day in DAYS} == after


@pytest.mark.parametrize("survived", [0, 1, 2])
def test_interrupted_erasure_is_completed_by_the_next_run(spark, landed, requests, monkeypatch, survived):
    replace, done = erasure._replace, []

    def failing(lines, path):
        if len(done) == survived:
            # A replacement that dies halfway has already removed the old day.
            replace(lines.where("false"), path)
            raise OSError("made-up failure")
        done.append(path)
        replace(lines, path)

    monkeypatch.setattr(erasure, "_replace", failing)
    with pytest.raises(OSError):
        B.erase_brokers(spark, landed, requests)
    monkeypatch.setattr(erasure, "_replace", replace)
    assert B.erase_brokers(spark, landed, requests.where("false")) == {DAYS[1]: 2, DAYS[2]: 1, DAYS[3]: 1}
    assert _ids(spark, landed) == LEFT


def test_merged_brokers_equal_a_plain_merge(spark, tables, scratch):
    import re
    rows = [r.asDict() for r in B.brokers(spark, tables).collect()]
    cluster = {r["id"]: r["cluster_id"] for r in B.broker_duplicate_clusters(spark, tables).collect()}
    reasons = {r["id"]: r for r in B.broker_checks(B.brokers(spark, tables)).collect()}
    people: dict[int, list[dict]] = {}
    for r in rows:
        people.setdefault(cluster.get(r["id"], r["id"]), []).append(r)

    def ok(r, column):
        if column == "email":
            return reasons[r["id"]]["_email_ok"]
        if column == "phone":
            return r["phone"] is not None and not reasons[r["id"]]["_phone_bad"]
        return bool(re.sub(r"\s", "", r[column] or ""))

    want = {}
    for members in people.values():
        members.sort(key=lambda r: (r["joined_at"] or dt.datetime.min, r["id"]), reverse=True)
        best = [next((r[c] for r in members if ok(r, c)), None) for c in ("name", "email", "phone", "country")]
        joined = min((r["joined_at"] for r in members if r["joined_at"]), default=None)
        want[min(r["id"] for r in members)] = (len(members), *best, joined)
    got = {r[0]: tuple(r[1:]) for r in B.merge_duplicate_brokers(spark, tables, scratch).collect()}
    assert got == want
    replaced = {r["id"]: r["person_id"] for r in spark.read.parquet(f"{scratch}/person_ids").collect()}
    assert replaced == {r["id"]: min(m["id"] for m in people[cluster.get(r["id"], r["id"])]) for r in rows}
