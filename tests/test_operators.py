"""Operators on small frames built in the test, including odd rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from landfall.operators.changes import VersionedTable, snapshot_changes, upsert, version_history
from landfall.operators.collections import tag_source, union_by_name
from landfall.operators.components import link_components
from landfall.operators.layout import compact
from landfall.plans import brokers as B
from landfall.sources.jdbc import RangeSplit, TableSource, range_predicates, read_table
from tests.helpers import assert_same

SCHEMA = "id bigint, name string, country string"


def test_range_predicates_cover_every_value_once():
    for lo, hi, n in [(1, 400, 8), (5, 6, 4), (-10, 10, 3), (0, 1_000_000, 7)]:
        preds = range_predicates("id", lo, hi, n)
        for v in list(range(lo - 3, min(hi, lo + 50) + 3)) + [hi - 1, hi, hi + 1, hi + 100]:
            hits = [p for p in preds if eval(_py(p), {"id": v})]
            assert len(hits) == 1, (v, preds)


def _py(pred: str) -> str:
    return pred.replace(" IS NULL", " is None").replace("OR", "or").replace("AND", "and")


def test_split_read_equals_whole(spark, tables):
    src = TableSource("brokers", path=f"{tables}/brokers.parquet")
    whole = read_table(spark, src)
    for n in (1, 3, 8):
        assert_same(read_table(spark, src, RangeSplit("id", n)), [r.asDict() for r in whole.collect()])
    # Bounds inside the data still drop nothing.
    assert read_table(spark, src, RangeSplit("id", 5, lower=50, upper=60)).count() == whole.count()


def test_missing_connection_settings_fail_before_reading():
    with pytest.raises(ValueError):
        TableSource("brokers", url="jdbc:mysql://db/x", user="u").validate()


def test_union_by_name_fills_and_widens(spark):
    a = spark.createDataFrame([(1, "x", (1, "p"))], "id int, v string, s struct<a: int, b: string>")
    b = spark.createDataFrame([(2.5, 7, (3,))], "id double, v int, s struct<a: int>")
    u = union_by_name(a, b)
    assert dict(u.dtypes)["id"] == "double"
    assert dict(u.dtypes)["v"] == "string"
    rows = sorted(u.collect(), key=lambda r: r["id"])
    assert rows[1]["v"] == "7" and rows[1]["s"]["b"] is None


def test_union_turns_nested_clashes_into_text(spark):
    a = spark.createDataFrame([(1, (12, "p"), [3])], "id int, s struct<volts: int, b: string>, tags array<int>")
    b = spark.createDataFrame([(2, ("about 12",), ["x"])], "id int, s struct<volts: string>, tags array<string>")
    for u in (union_by_name(a, b), union_by_name(b, a)):
        got = {r["id"]: (r["s"]["volts"], r["s"]["b"], r["tags"]) for r in u.collect()}
        assert got == {1: ("12", "p", ["3"]), 2: ("about 12", None, ["x"])}


def test_union_refuses_struct_against_text(spark):
    a = spark.createDataFrame([(1, (1,))], "id int, s struct<a: int>")
    b = spark.createDataFrame([(2, "text")], "id int, s string")
    with pytest.raises(TypeError):
        union_by_name(a, b)


def test_tag_source_replaces_in_place(spark):
    df = spark.createDataFrame([(1, "manual", 2.0), (2, None, 3.0)], "id int, source string, x double")
    out = tag_source(df, "products")
    assert out.columns == ["id", "source", "x"]
    assert {r["source"] for r in out.collect()} == {"products"}


def test_compact_writes_exactly_n_files(spark, scratch):
    df = spark.range(0, 1000).repartition(13)
    for n in (1, 4):
        path = f"{scratch}/c{n}"
        compact(df, n).write.json(path)
        files = [f for f in os.listdir(path) if f.startswith("part-")]
        assert len(files) == n
        assert spark.read.json(path).count() == 1000


def test_compact_fills_every_file_of_a_small_input(spark, scratch):
    for rows, files in ((10, 8), (8, 8), (3, 8)):
        path = f"{scratch}/r{rows}"
        df = spark.range(0, rows, 1, 2).select("id", F.col("id").alias("a.b"))
        compact(df, files).write.parquet(path)
        back = spark.read.parquet(path)
        assert back.columns == ["id", "a.b"]
        assert sorted(r["id"] for r in back.collect()) == list(range(rows))
        assert back.select(F.input_file_name()).distinct().count() == min(rows, files)


def test_broker_rules_on_small_rows(spark):
    # Made-up people, one for each rule.
    rows = [(1, "Ada", "a@b.de", "+49-30-123456", None), (2, "Ada", "a@b.de\n", None, "email"),
            (3, "Ada", "a@b@c.de", None, "email"), (4, "Ada", "a@bde", None, "email"),
            (5, "Ada", None, "n/a", "email"), (6, "Ada", "a@b.de", "n/a", "phone"),
            (7, "Ada", "a@b.de", "123456", "phone"), (8, " \t", "a@b.de", None, "name"),
            (9, None, "a@b.de", "1", "phone"), (10, "Ada", "a b@c.de", None, "email")]
    df = spark.createDataFrame(rows, "id int, name string, email string, phone string, want string")
    assert [r["id"] for r in B.broker_reason(df).where("NOT (reason <=> want)").collect()] == []


def _snap(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_snapshot_changes_null_safe(spark):
    old = _snap(spark, [(1, "a", None), (2, "b", "x"), (3, "c", "y"), (4, None, None)])
    new = _snap(spark, [(1, "a", None), (2, "b", "X"), (4, None, None), (5, "e", None)])
    got = {r["id"]: r["change"] for r in snapshot_changes(old, new).collect()}
    assert got == {2: "updated", 3: "deleted", 5: "inserted"}


def test_version_history(spark):
    d1, d2 = dt.date(2026, 3, 14), dt.date(2026, 3, 15)
    old = _snap(spark, [(1, "a", None), (2, "b", "x"), (3, "c", "y")])
    new = _snap(spark, [(1, "a", None), (2, "b", "X"), (5, "e", None)])
    got = sorted((r["id"], r["country"], r["valid_from"], r["valid_to"], r["is_current"])
                 for r in version_history(old, new, d1, d2).collect())
    assert got == [(1, None, d1, None, True), (2, "X", d2, None, True), (2, "x", d1, d2, False),
                   (3, "y", d1, d2, False), (5, None, d2, None, True)]


def test_upsert_is_idempotent(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    table.write(_snap(spark, [(1, "a", None), (2, "b", "x")]))
    new = _snap(spark, [(2, "b", "Y"), (3, "c", None)])
    merged = upsert(table.read(), new, "id")
    table.write(merged)
    again = upsert(table.read(), new, "id")
    table.write(again)
    want = [{"id": 1, "name": "a", "country": None}, {"id": 2, "name": "b", "country": "Y"},
            {"id": 3, "name": "c", "country": None}]
    assert_same(table.read(), want)
    assert table.versions() == [0, 1, 2]


def _union_find(pairs, ids):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {i: find(i) for i in ids}


def test_components_match_union_find(spark):
    # A chain linked alternately by name and phone, plus isolated and null-keyed rows.
    rows = [(1, "a", None), (2, "a", "p1"), (3, "b", "p1"), (4, "b", None), (5, "c", "p2"),
            (6, None, None), (7, "d", "p2"), (8, "e", "p3"), (9, "f", "p3"), (10, "f", None)]
    df = spark.createDataFrame(rows, "id bigint, name string, phone string")
    got = {r["id"]: r["component"] for r in
           link_components(df, "id", [F.col("name"), F.col("phone")]).collect()}
    pairs = [(a[0], b[0]) for a in rows for b in rows if a[0] < b[0] and (
        (a[1] is not None and a[1] == b[1]) or (a[2] is not None and a[2] == b[2]))]
    linked = {i for p in pairs for i in p}
    uf = _union_find(pairs, [r[0] for r in rows])
    assert got == {i: uf[i] for i in linked}


def test_broker_clusters_match_union_find(spark, tables):
    import re
    rows = B.brokers(spark, tables).collect()

    def name_key(n):
        return re.sub(r"\s+", " ", n.strip()).lower() if n is not None else None

    def phone_key(p):
        d = re.sub(r"[^0-9]", "", p) if p is not None else ""
        return d if len(d) >= 7 else None
    by_key = {}
    pairs = []
    for r in rows:
        for k in (("n", name_key(r["name"])), ("p", phone_key(r["phone"]))):
            if k[1] is None:
                continue
            if k in by_key:
                pairs.append((by_key[k], r["id"]))
            else:
                by_key[k] = r["id"]
    linked = {i for p in pairs for i in p}
    uf = _union_find(pairs, [r["id"] for r in rows])
    want = [{"id": i, "cluster_id": uf[i]} for i in linked]
    assert_same(B.broker_duplicate_clusters(spark, tables), want)


def test_dense_rank_matches_window(spark):
    from pyspark.sql import Window

    from landfall.operators.ranking import dense_rank_desc
    # One large group with ties and nulls, plus small groups and a null group.
    rows = [("big", float(v % 37)) for v in range(500)] + [("small", 1.0), ("small", 1.0), ("small", 3.0)]
    rows += [(None, 2.0), (None, 5.0), ("big", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = dense_rank_desc(df, "g", "v", partitions=7)
    want = df.withColumn("rank", F.when(df["v"].isNotNull(), F.dense_rank().over(
        Window.partitionBy("g").orderBy(df["v"].desc()))))
    assert_same(got, [r.asDict() for r in want.collect()])


def test_prune_keeps_newest_and_foreign_versions(spark, scratch):
    path = f"{scratch}/t"
    other = VersionedTable(spark, path)
    other.write(_snap(spark, [(1, "a", None)]))
    table = VersionedTable(spark, path)
    for i in range(5):
        table.write(_snap(spark, [(i, "x", None)]))
    table.prune(keep=2)
    assert table.versions() == [0, 4, 5]
    assert_same(table.read(), [{"id": 4, "name": "x", "country": None}])


def test_merge_keeps_columns_of_an_empty_collection(spark, sf01, scratch):
    from landfall.plans.collections import merge_collections
    from landfall.sources.collections import CollectionSource
    empty = f"{scratch}/empty_products"
    spark.read.parquet(f"{sf01}/products.parquet").where("1 = 0").write.parquet(empty)
    sources = {"installations": CollectionSource("installations", path=f"{sf01}/installations.parquet",
                                                 format="parquet"),
               "products": CollectionSource("products", path=empty, format="parquet")}
    path, df = merge_collections(spark, sources, scratch, "20260315")
    assert {"sku", "specs", "price_usd"} <= set(df.columns)
    back = spark.read.schema(df.schema).json(path)
    assert back.count() == spark.read.parquet(f"{sf01}/installations.parquet").count()
    assert {r["source"] for r in back.select("source").distinct().collect()} == {"installations"}


def test_top_k_matches_a_full_ranking(spark):
    from pyspark.sql import Window

    from landfall.operators.ranking import top_k_per_group
    # One large group with many ties, small groups, and a group smaller than k.
    rows = [("big", i, i % 13) for i in range(400)] + [("small", i, 5) for i in range(4)] + [("one", 1, 1)]
    df = spark.createDataFrame(rows, "g string, id int, n int")
    order = [F.desc("n"), F.asc("id")]
    got = top_k_per_group(df, "g", order, 10, key="id", buckets=7)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).where("rank <= 10")
    assert_same(got, [r.asDict() for r in want.collect()])


def test_dense_rank_without_exchange_reuse(spark):
    from landfall.operators.ranking import dense_rank_desc
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(300_000).selectExpr("id % 2 AS g", "id AS v")
        ranked = dense_rank_desc(df, "g", "v")
        assert ranked.where("rank <> int((299998 + g - v) / 2) + 1").isEmpty() and ranked.count() == 300_000
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
