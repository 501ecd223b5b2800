"""Near copies and nearest neighbours against brute force; the vectors and texts are made up for the tests."""

from __future__ import annotations

import numpy as np

from landfall.llm import hamming_search, near_copies, vector_copies
from landfall.llm.tables import table


def first_reachable(ids, links):
    first = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(first[a], first[b])
            changed |= first[a] != low or first[b] != low
            first[a] = first[b] = low
    return first


def test_near_copies_match_all_pairs(spark, sf01):
    docs = table(spark, sf01, "documents").select("doc_id", "text")
    odd = [(-1, None), (-2, " \n"), (-3, "one two"), (-4, "ONE\ttwo"), (-5, "word " * 5000)]
    docs = docs.unionByName(spark.createDataFrame(odd, docs.schema))
    sets = {r["doc_id"]: set(near_copies.shingles(r["text"]).tolist()) for r in docs.collect()}
    ids = sorted(i for i in sets if sets[i])
    links = [(a, b) for n, a in enumerate(ids) for b in ids[:n]
             if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = first_reachable(sets, links)
    rows = near_copies.near_copies(docs, 85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        i: (len(s), want[i], want[i] == i) for i, s in sets.items()}
    assert near_copies.near_copies(docs.limit(0)).count() == 0


def test_repeated_rows_and_null_ids_are_compared(spark):
    words = [f"w{i}" for i in range(200)]
    near = " ".join([*words[:-1], "end"])
    rows = [(1, " ".join(words))] * 50 + [(1, "another text under the same id")] + [(None, near), (None, "all alone here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_copies.near_copies(docs, 85).collect()
    assert len(got) == len(rows)
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in got) == [
        (0, 0, True), (0, 1, False)] + [(1, 1, True)] * 51


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(1)
    items = rng.integers(0, 2**63, 1500, dtype=np.uint64)
    same = np.mean(near_copies.sketch(items[:1000]) == near_copies.sketch(items[500:]))
    assert abs(same - 1 / 3) < 0.12
    assert (near_copies.sketch(items[:1]) != near_copies.EMPTY).all()


def test_pairs_at_the_wanted_similarity_share_a_band():
    rng, missed = np.random.default_rng(3), 0
    rows = near_copies.band_rows(80)
    for _ in range(2000):
        items = rng.integers(0, 2**63, 100, dtype=np.uint64)  # 80 of 100 in common
        a, b = (near_copies.band_keys(near_copies.sketch(s), rows) for s in (items[:90], items[10:]))
        missed += not (a == b).any()
    assert missed <= 9 and near_copies.band_rows(85) == 8


def made_up_vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 16))
    x[100:160] = x[100] + 0.05 * rng.normal(size=(60, 16))
    for i in range(200, 230):  # a chain whose ends are far apart
        x[i] = np.cos(i / 5) * x[200] / np.linalg.norm(x[200]) + np.sin(i / 5) * np.eye(16)[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, [1.0])]
    return x, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def test_near_vectors_match_all_pairs(spark):
    x, vectors = made_up_vectors(spark)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    first = first_reachable(range(len(x)), np.argwhere(near).tolist())
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vector_copies.near_vectors(vectors).collect()}
    assert got == {i: (near[i].sum(), first[i], first[i] == i) for i in first} | {i: (0, i, True) for i in range(1000, 1005)}
    assert vector_copies.near_vectors(vectors.limit(0)).count() == 0


def test_sorted_passes_alone_find_the_links(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(3000, 64))
    x[2000:] = x[:1000] + 0.3 * x[2000:]  # planted pairs with a cosine of about 0.96
    rows = spark.createDataFrame(list(enumerate(x.tolist())), "id long, vector array<double>")
    found = {frozenset(link) for link in vector_copies.pass_links(rows, range(24), 0.9).collect()}
    assert found == {frozenset((i, i + 2000)) for i in range(1000)}


def test_near_vectors_within_a_dense_topic(spark):
    rng = np.random.default_rng(4)
    away = rng.normal(size=(5000, 64)) / 8
    away[4500:] = 0.6 * away[:500] + 0.8 * away[4500:]
    x = away * 0.1 ** 0.5
    x[:, 0] += 0.9 ** 0.5  # any two have a cosine of about 0.9, planted pairs 0.96
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    vectors = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    least = 0.95
    group = {r["vec_id"]: r["component_id"] for r in vector_copies.near_vectors(vectors, least).collect()}
    pairs = [(i, i + 4500) for i in range(500) if x[i] @ x[i + 4500] >= least]
    assert len(pairs) > 300 and sum(group[a] == group[b] for a, b in pairs) >= 0.99 * len(pairs)
    assert vector_copies.passes_for(1_000_000, 0.9) > vector_copies.passes_for(2000, 0.9)


def test_search_finds_the_nearest(spark, sf01):
    vectors = table(spark, sf01, "embeddings")
    data = {r["vec_id"]: np.array(r["embedding"], float) for r in vectors.collect()}
    rows = hamming_search.search(vectors, lambda key: key % 100 == 0).collect()
    hits = 0
    for q in {r["query_id"] for r in rows}:
        want = sorted((float(np.sqrt(((v - data[q]) ** 2).sum())), i) for i, v in data.items() if i != q)[:10]
        got = sorted((r["rank"], r["score"], r["vec_id"]) for r in rows if r["query_id"] == q)
        assert [r[0] for r in got] == list(range(1, 11)) and got == sorted(got, key=lambda r: (r[1], r[2]))
        hits += len({i for _, i in want} & {r[2] for r in got})
    assert hits >= 0.9 * len(rows) and len(rows) == 10 * sum(i % 100 == 0 for i in data)
    _, odd = made_up_vectors(spark)
    few = hamming_search.search(odd.where("vec_id IN (0, 1, 2, 1001)"), lambda key: key % 100 == 0).collect()
    assert [r["query_id"] for r in few] == [0, 0]
    assert hamming_search.search(odd.limit(0), lambda key: key % 100 == 0).count() == 0
