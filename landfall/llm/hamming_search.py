"""Nearest neighbours by multi-index hashing of learned binary codes.

Vectors are centred and turned by rotations learned so that little is lost when
only the signs are kept; the signs of all rotations make a long code.  A code is
split into substrings and each has an index of its own.  Two codes within a
Hamming radius must, in at least one substring, differ by no more than the
radius divided by the number of substrings.  So probing every substring's index
for all values that near finds every code within the radius.  Those are
ranked by the Euclidean distance of the original vectors, in double precision.

Rotations and radius are fitted to at most about ``sample`` vectors; every
vector is indexed.  The radius is one within which the sample finds nearly all of its
own true neighbours.  Neighbours only come closer as vectors are added.  A
query that finds too few within the radius doubles it, until it has enough or
has seen all.

Each task indexes blocks of vectors and answers all queries of a block of
queries, which is small enough to send to every task.  Each query gets its
nearest from every block, and the best of those are the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from landfall.llm.vectors import matrix, usable

ROTATIONS, FITTING = 4, 20
#: Share of true neighbours in the sample that the radius takes in.
WITHIN = 0.995
#: Vectors that a task indexes together, and queries that are sent to the tasks together.
BLOCK, QUERIES = 50_000, 20_000

DIFFERING = np.bitwise_count(np.arange(256, dtype=np.uint8)).astype(int)


@dataclass
class Codes:
    """How vectors become codes, and how far apart neighbours' codes may be."""

    centre: np.ndarray
    rotations: list[np.ndarray]
    radius: int = 0

    def encode(self, x: np.ndarray) -> np.ndarray:
        """A row of bytes for each vector; each byte is a substring."""
        return np.packbits(np.hstack([(x - self.centre) @ r > 0 for r in self.rotations]), axis=1)


def learn_codes(x: np.ndarray, k: int, seed: int = 6) -> Codes:
    rng = np.random.default_rng(seed)
    codes = Codes(x.mean(axis=0), [])
    flat = x - codes.centre
    for _ in range(ROTATIONS):
        turn = np.linalg.qr(rng.normal(size=(x.shape[1], x.shape[1])))[0]
        for _ in range(FITTING):
            # The rotation that brings the vectors nearest to their own signs.
            u, _, v = np.linalg.svd(flat.T @ np.sign(flat @ turn), full_matrices=False)
            turn = u @ v
        codes.rotations.append(turn)
    signs = codes.encode(x)
    tried = rng.permutation(len(x))[:200]
    far = [np.sort(hamming(signs, signs[i])[nearest(x, x[i], k + 1)])[1:] for i in tried]
    codes.radius = math.ceil(np.quantile(np.concatenate(far), WITHIN)) if len(x) > 1 else 0
    return codes


def hamming(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ code).sum(axis=1, dtype=int)


def distances(x: np.ndarray, q: np.ndarray) -> np.ndarray:
    return np.sqrt(((x - q) ** 2).sum(axis=1))


def nearest(x: np.ndarray, q: np.ndarray, k: int) -> np.ndarray:
    return np.argsort(distances(x, q), kind="stable")[:k]


class Index:
    """The codes of a block of vectors, ordered by each of their substrings."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(column, kind="stable") for column in codes.T]
        self.starts = [np.searchsorted(column[o], np.arange(257)) for column, o in zip(codes.T, self.order)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every vector whose code differs in at most ``radius`` bits."""
        near = radius // len(code)
        found = np.zeros(len(self.codes), bool)
        for value, order, starts in zip(code, self.order, self.starts):
            probes = np.flatnonzero(DIFFERING[np.arange(256) ^ value] <= near)
            sizes = starts[probes + 1] - starts[probes]
            ends = np.cumsum(sizes)
            found[order[np.arange(ends[-1]) + np.repeat(starts[probes] - ends + sizes, sizes)]] = True
        at = np.flatnonzero(found)
        return at[hamming(self.codes[at], code) <= radius]


def search(vectors: DataFrame, is_query, k: int = 10, sample: int = 10_000, key: str = "vec_id",
           vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors of every vector for which ``is_query`` holds, itself excepted.

    Returns ``query_id``, ``rank`` (from 1; ties go to the smaller id), ``vec_id`` and ``score``,
    the distance.  Vectors that are null, zero, of unusual length or that hold null or non-finite
    numbers take no part.
    """
    rows = usable(vectors, key, vector)
    queries = rows.where(is_query(F.col("id")))
    n, asked = rows.count(), queries.count()
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < min(1.0, sample / max(n, 1)) * (1 << 20)).toPandas()
    context = vectors.sparkSession.sparkContext
    schema = "query_id long, vec_id long, score double"
    if chosen.empty or not asked:
        return context.parallelize([], 1).toDF(schema).withColumn("rank", F.lit(0)).select("query_id", "rank", "vec_id", "score")
    codes = learn_codes(matrix(chosen["vector"]), k)

    parts, found = math.ceil(asked / QUERIES), []
    for part in range(parts):
        block = queries.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toPandas()
        shared = context.broadcast((codes, block["id"].tolist(), matrix(block["vector"])))
        found.append(rows.mapInPandas(_answer(shared, k), schema))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    results = found[0]
    for more in found[1:]:
        results = results.unionByName(more)
    return results.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _answer(shared, k: int):
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= BLOCK:
                yield pd.concat(held)
                held = []
        if held:
            yield pd.concat(held)

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, query_ids, queries = shared.value
        asked = codes.encode(queries)
        for block in blocks(batches):
            if block.empty:
                continue
            # In order of id, so that a stable sort settles ties.
            block = block.sort_values("id")
            ids, x = block["id"].to_numpy(), matrix(block["vector"])
            index = Index(codes.encode(x))
            found = []
            for query, q, code in zip(query_ids, queries, asked):
                radius = max(1, codes.radius)
                while True:
                    at = index.within(code, radius)
                    at = at[ids[at] != query]
                    if len(at) >= k or radius >= 8 * len(code):
                        break
                    radius *= 2
                far = distances(x[at], q)
                top = np.argsort(far, kind="stable")[:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[at[top]], "score": far[top]}))
            yield pd.concat(found)

    return answer
