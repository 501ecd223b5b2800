"""Sinks and sources on small inputs built in the test, odd values included."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from landfall import paths
from landfall.functions.encode import encode_json
from landfall.plans import brokers as B
from landfall.plans import collections as C
from landfall.plans import streams as S
from landfall.schemas import BROKERS, SALES_TEXT
from landfall.sinks.json_array import read_json_array, write_json_array
from landfall.sinks.snapshots import write_day, write_days, write_json_snapshot, write_parquet_snapshot
from landfall.sinks.topic import stream_to_topic
from landfall.sources.files import read_csv
from landfall.streaming.sinks import CheckpointMismatch, check_pairing, run_stream
from tests.helpers import assert_same


def test_encode_json_round_trip(spark, tables):
    b = B.brokers(spark, tables)
    enc = encode_json(b, key="id")
    back = enc.select(F.from_json("json", BROKERS, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
                      .alias("r")).select("r.*")
    assert_same(back, [r.asDict() for r in b.collect()])
    first = json.loads(enc.where(F.col("json").contains("name")).first()["json"])
    assert list(first)[:3] == ["id", "name", "email"]


def test_all_null_row_encodes_as_empty_object(spark):
    df = spark.createDataFrame([(None, None)], "a int, b string")
    assert encode_json(df).first()["json"] == "{}"


def test_csv_keeps_quoting_spaces_and_zeros(spark, scratch):
    # Made-up export lines exercising quoting rules.
    text = ('date,product,category,quantity,unit_price,total_sales,customer_id,region\n'
            '2026-03-01,"Panel, ""Pro"" 40",Solar,2,99.90,199.80,C001,North\n'
            '2026-03-02," Ölfilter  ",,007,1.50,10.50,C002, South \n'
            ',,,,,,,\n')
    path = os.path.join(scratch, "sales.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    rows = read_csv(spark, path).collect()
    assert [tuple(r) for r in rows] == [
        ("2026-03-01", 'Panel, "Pro" 40', "Solar", "2", "99.90", "199.80", "C001", "North"),
        ("2026-03-02", " Ölfilter  ", None, "007", "1.50", "10.50", "C002", " South "),
        (None,) * 8]
    assert read_csv(spark, path).schema == SALES_TEXT


def test_csv_with_only_a_header_gives_no_rows(spark, scratch):
    path = os.path.join(scratch, "empty.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("date,product,category,quantity,unit_price,total_sales,customer_id,region\n")
    assert read_csv(spark, path).count() == 0


def test_snapshot_rerun_replaces_only_that_day(spark, sf01, scratch):
    b = B.brokers(spark, sf01)
    write_json_snapshot(b, scratch, "mysql_data", "20260314")
    p = write_json_snapshot(b, scratch, "mysql_data", "20260315")
    p2 = write_json_snapshot(b, scratch, "mysql_data", "20260315")
    assert p == p2
    n = b.count()
    assert spark.read.schema(BROKERS).json(p).count() == n
    assert spark.read.schema(BROKERS).json(f"{scratch}/mysql_data/20260314.json").count() == n


def test_empty_parquet_snapshot_keeps_schema(spark, sf01, scratch):
    empty = B.brokers(spark, sf01).where("1 = 0")
    p = write_parquet_snapshot(empty, scratch, "mysql_data", "20260315")
    back = spark.read.parquet(p)
    assert back.count() == 0 and back.schema == B.brokers(spark, sf01).schema


def test_day_rewrite_with_no_rows_clears_the_day(spark, scratch):
    df = spark.createDataFrame([(1, "20260301")], "x int, dt string")
    write_day(df, scratch, "readings", "20260301")
    write_day(df.where("1 = 0"), scratch, "readings", "20260301")
    assert spark.read.schema("x int").parquet(f"{scratch}/readings/dt=20260301").count() == 0


def test_empty_json_array(spark, scratch):
    df = spark.createDataFrame([], "a int")
    paths = write_json_array(df, scratch, "iot_data", "20260301")
    with open(paths[0].removeprefix("file://"), encoding="utf-8") as fh:
        assert fh.read() == "[\n\n]"
    paths = write_json_array(df, scratch, "iot_data", "20260302", shards=4)
    assert len(paths) == 1
    with open(paths[0].removeprefix("file://"), encoding="utf-8") as fh:
        assert json.load(fh) == []


def test_every_json_array_shard_is_written(spark, scratch):
    paths = write_json_array(spark.range(100), scratch, "iot_data", "20260303", shards=64)
    assert len(paths) == len(set(paths)) == 64
    found = []
    for path in paths:
        with open(path.removeprefix("file://"), encoding="utf-8") as fh:
            found += [row["id"] for row in json.load(fh)]
    assert sorted(found) == list(range(100))


def test_one_document_is_written_and_read_by_many_tasks(spark, scratch):
    settings = {"spark.sql.files.maxPartitionBytes": "2k", "spark.sql.files.openCostInBytes": "0",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    # Repeated and null places in the order, and texts with the marks that frame a document.
    rows = spark.range(1000).selectExpr("IF(id % 100 = 0, NULL, id DIV 3) AS place", "id",
                                        """IF(id % 2 = 0, '],\\n[ "é"', NULL) AS text""").repartition(5)
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        spark.sparkContext.setJobGroup("document", "")
        path, = write_json_array(rows, scratch, "iot_data", "20260304", order_by=("place",))
        spark.sparkContext.setJobGroup("other", "")
        status = spark.sparkContext.statusTracker()
        jobs = [status.getJobInfo(job) for job in status.getJobIdsForGroup("document")]
        assert all(status.getStageInfo(job.stageIds[-1]).numTasks > 1 for job in jobs)
        back = read_json_array(spark, path, rows.select("id", "text").schema)
        assert back.rdd.getNumPartitions() > 5
        want = sorted(rows.collect(), key=lambda r: (r["place"] is not None, r["place"], str(r["id"])))
        assert_same(back, [{"id": r["id"], "text": r["text"]} for r in want])
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    with open(path, encoding="utf-8") as fh:
        text = fh.read()
    found = json.loads(text)
    assert text.startswith("[\n{") and text.endswith("}\n]") and text.count("\n") == 1001
    assert [r["id"] for r in found] == [r["id"] for r in want]
    assert os.listdir(f"{scratch}/iot_data") == ["20260304.json"]


def test_documents_in_any_layout_are_read(spark, scratch):
    # A made-up array whose first line could be taken for a whole element.
    rows = [{"a": 1, "b": [{"a": 2}, {"a": 3}]}, {"a": 4}]
    layouts = [json.dumps(rows), json.dumps(rows, indent=1), '[\n{"a": 1, "b": [{"a": 2},\n{"a": 3}]},\n{"a": 4}\n]', "[\n\n]"]
    for i, text in enumerate(layouts):
        with open(f"{scratch}/{i}.json", "w", encoding="utf-8") as out:
            out.write(text)
        found = read_json_array(spark, f"{scratch}/{i}.json", spark.createDataFrame([], "a int").schema).collect()
        assert [r["a"] for r in found] == ([1, 4] if i < 3 else [])


def test_rewriting_all_days_empties_days_that_lost_their_rows(spark, scratch):
    schema = "x int, dt string"
    old = [(1, "20260228"), (2, "20260301"), (3, "20260302"), (4, "20260303")]
    write_days(spark.createDataFrame(old, schema), scratch, "readings")
    new = spark.createDataFrame([(5, "20260301"), (6, "20260303")], schema)
    write_days(new, scratch, "readings", days=["20260301", "20260303"])
    back = spark.read.schema(schema).parquet(f"{scratch}/readings")
    # The day before the covered range stays, the one inside it is emptied.
    assert sorted(tuple(r) for r in back.collect()) == [(1, "20260228"), (5, "20260301"), (6, "20260303")]


def test_stream_is_published_to_a_spool_once(spark, scratch):
    spark.createDataFrame([(1, "a"), (2, None)], "id int, v string").write.parquet(f"{scratch}/in")
    rows = spark.readStream.schema("id int, v string").parquet(f"{scratch}/in")
    for _ in range(2):  # the second start finds everything sent
        q = stream_to_topic(rows, "iot_data", f"{scratch}/checkpoint", path=f"{scratch}/spool")
        q.processAllAvailable()
        q.stop()
    sent = spark.read.parquet(f"{scratch}/spool").collect()
    assert sorted(r["value"] for r in sent) == ['{"id":1,"v":"a"}', '{"id":2}']
    assert {(r["key"], r["topic"]) for r in sent} == {(None, "iot_data")}


def test_merged_schema_report(spark, tables):
    rows = {r["column_name"]: r for r in C.merged_collection_schema(spark, tables).collect()}
    assert len(rows) == 14
    assert rows["source"]["in_installations"] and rows["source"]["in_products"]
    assert rows["location"]["data_type"] == "struct<city:string,country:string>"
    assert rows["sku"]["in_products"] and not rows["sku"]["in_installations"]


def test_run_stream_stops_after_timeout(spark, sf01, scratch):
    q = S.land_topic_stream(spark, S.topic_stream_source(sf01), scratch, "json")
    started = dt.datetime.now()
    run_stream(q, timeout=8)
    assert not q.isActive
    assert (dt.datetime.now() - started).total_seconds() < 60
    assert S.read_landed(spark, scratch, "json").count() in (0, spark.read.parquet(
        f"{sf01}/iot_messages.parquet").count())


def test_one_shard_equals_the_single_document(spark, sf01, scratch):
    from landfall.plans import readings as R
    source = R.topic_table(sf01)
    single = R.backfill_topic(spark, source, scratch, "20260301")
    sharded = R.backfill_topic(spark, source, scratch, "20260302", shards=1)
    files = [f for f in os.listdir(sharded) if f.startswith("part-")]
    assert len(files) == 1
    with open(single, "rb") as a, open(os.path.join(sharded, files[0]), "rb") as b:
        assert a.read() == b.read()


def test_auto_shards_follow_input_splits(spark, sf01, scratch):
    from landfall.plans import readings as R
    folder = R.backfill_topic(spark, R.topic_table(sf01), scratch, "20260303", shards="auto")
    files = [f for f in os.listdir(folder) if not f.startswith(("_", "."))]
    assert 1 <= len(files) <= spark.sparkContext.defaultParallelism
    total = 0
    for f in files:
        with open(os.path.join(folder, f), encoding="utf-8") as fh:
            total += len(json.loads(fh.read().replace("NaN", "null")))
    assert total == spark.read.parquet(f"{sf01}/iot_messages.parquet").count()


class EndedQuery:
    """Stands in for a stream that runs on, or one that has failed."""

    def __init__(self, error=None):
        self.isActive, self.error, self.name, self.id = error is None, error, "made up", 1

    def exception(self):
        return self.error

    def stop(self):
        self.isActive = False


def test_run_stream_watches_all_queries():
    running = EndedQuery()
    with pytest.raises(RuntimeError):
        run_stream(running, EndedQuery("lost"))
    assert not running.isActive
    both, began = [EndedQuery(), EndedQuery()], time.monotonic()
    run_stream(*both, timeout=1)
    assert time.monotonic() - began < 1.9 and not any(q.isActive for q in both)


def test_restart_after_a_stop_within_the_first_batch(spark, scratch):
    sink, checkpoint = f"{scratch}/sink", f"{scratch}/checkpoint"
    check_pairing(spark, sink, checkpoint)
    for name in (f"{sink}/_spark_metadata/0", f"{checkpoint}/offsets/0"):
        paths.write_text(spark, name, "v1")
    check_pairing(spark, sink, checkpoint)
    with pytest.raises(CheckpointMismatch):
        check_pairing(spark, sink, f"{scratch}/fresh")
