"""Near-duplicate vectors by sorted projection passes.

In each pass a vector gets the signs of its projections on random directions,
one after another, as a key.  Near copies agree in most signs, so they stand close
together once all vectors are sorted by that key.  Each is compared with a
bounded number of those after it, by the cosine of the original vectors.  Equal
keys are ordered by chance.  Passes use different directions, and the pairs
found in any of them are united.

The number of passes grows with the table.  Then a random block of vectors is compared
with all others, only to measure what the passes missed.  If too many of the block have a near
one outside their group, as in a dense topic, as many passes again and another block follow.

How many vectors a vector is linked with directly is counted within its group.
Those near enough to the group's first vector must all be near enough to each
other, as the angles add up at most, so a large group of copies is counted
without forming its pairs.  Only the others are compared one by one, in blocks.

Vectors that are null, zero, of unusual length or that hold null or non-finite
numbers are linked with nothing; a null id too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from landfall.llm.graph import components
from landfall.llm.tables import stored
from landfall.llm.vectors import matrix, usable

PASSES, DIRECTIONS, NEIGHBOURS = 24, 32, 64
#: Share of evenly spread pairs at the least cosine that the first passes may miss.
MISSED = 0.001
#: Vectors of a block that is compared with all, and the share of them whose near ones must all be in their group.
SAMPLE, RECALL = 2000, 0.99
#: Vectors that one counting task holds on either side.
BLOCK = 1000


def _units(vectors: pd.Series) -> np.ndarray:
    x = matrix(vectors)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def passes_for(n: int, least: float) -> int:
    """Passes that a table of ``n`` vectors begins with."""
    # Two vectors stand close enough if they agree in the signs that part the table into runs of neighbours.
    signs = math.log2(max(n / NEIGHBOURS, 1))
    met = (1 - math.acos(least) / math.pi) ** signs
    return max(PASSES, math.ceil(math.log(MISSED) / math.log1p(-met))) if met < 1 else PASSES


def _keys(turns: range):
    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            x = matrix(batch["vector"])
            for turn in turns:
                signs = x @ np.random.default_rng([8, turn]).normal(size=(x.shape[1], DIRECTIONS)) > 0
                yield batch.assign(turn=turn, key=signs @ (1 << np.arange(DIRECTIONS)[::-1]))

    return keys


def _near(least: float):
    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """For each vector, the first of those that it is joined with in the sorted order."""
        rest = None
        for batch in batches:
            # The last ones of a batch still meet the first of the next.
            batch = batch if rest is None else pd.concat([rest, batch])
            rest = batch.iloc[-NEIGHBOURS:]
            if batch.empty:
                continue
            x, turn, ids = _units(batch["vector"]), batch["turn"].to_numpy(), batch["id"].to_numpy()
            a, b = [], []
            for step in range(1, min(NEIGHBOURS, len(x) - 1) + 1):
                near = np.flatnonzero((np.einsum("ij,ij->i", x[:-step], x[step:]) >= least) & (turn[:-step] == turn[step:]))
                a.append(near)
                b.append(near + step)
            if not a:
                continue
            a, b, first = np.concatenate(a), np.concatenate(b), np.arange(len(x))
            while len(a):
                before = first.copy()
                low = np.minimum(first[a], first[b])
                np.minimum.at(first, a, low)
                np.minimum.at(first, b, low)
                first = first[first]
                if (first == before).all():
                    break
            joined = first != np.arange(len(x))
            yield pd.DataFrame({"a": ids[joined], "b": ids[first[joined]]})

    return chain


def _beside(block, least: float):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The vectors of the block that have a near one, and whether one of those is outside their group."""
        ids, parts, x = block.value
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                rows = batch.iloc[at:at + BLOCK]
                near = (x @ _units(rows["vector"]).T >= least) & (ids[:, None] != rows["id"].to_numpy())
                apart = (near & (parts[:, None] != rows["component"].to_numpy())).any(axis=1)
                linked = near.any(axis=1)
                yield pd.DataFrame({"id": ids[linked], "apart": apart[linked]})

    return compare


def pass_links(rows: DataFrame, turns: range, least: float) -> DataFrame:
    """Links ``a``, ``b`` that these passes find between the vectors of ``rows`` (``id``, ``vector``)."""
    kind = rows.schema["vector"].dataType.simpleString()
    keyed = rows.mapInPandas(_keys(turns), f"id long, vector {kind}, turn int, key long").withColumn(
        "tie", F.xxhash64("turn", "id"))
    ordered = keyed.repartitionByRange("turn", "key", "tie").sortWithinPartitions("turn", "key", "tie")
    return stored(ordered.mapInPandas(_near(least), "a long, b long").distinct())


def _groups(rows: DataFrame, least: float) -> DataFrame:
    """``id`` and ``component`` of the vectors that are linked with others."""
    n = rows.count()
    links, done, passes = rows.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0), 0, passes_for(n, least)
    blocks, block = max(1, math.ceil(n / SAMPLE)), 0
    while True:
        while done < passes:
            turns = range(done, min(done + PASSES, passes))
            links = links.unionByName(pass_links(rows, turns, least))
            done = turns.stop
        groups = components(links)
        told = rows.join(groups, "id", "left").select("id", "vector", F.coalesce("component", "id").alias("component"))
        chosen = told.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block % blocks).toPandas()
        if chosen.empty:
            return groups
        shared = rows.sparkSession.sparkContext.broadcast(
            (chosen["id"].to_numpy(), chosen["component"].to_numpy(), _units(chosen["vector"])))
        found = told.mapInPandas(_beside(shared, least), "id long, apart boolean").groupBy("id").agg(F.max("apart").alias("apart"))
        linked, missed = found.agg(F.count("*"), F.count_if("apart")).first()
        if missed <= (1 - RECALL) * linked:
            return groups
        links, passes, block = groups.select(F.col("id").alias("a"), F.col("component").alias("b")), 2 * passes, block + 1


def _count(least: float):
    def count(group: pd.DataFrame) -> pd.DataFrame:
        """Links of vectors outside the core with all others, counted for both ends."""
        x, ids, probe, core = _units(group["vector"]), group["id"].to_numpy(), group["probe"].to_numpy(), group["core"].to_numpy()
        near = (x[probe] @ x[~probe].T >= least) & (ids[probe][:, None] != ids[~probe][None])
        return pd.DataFrame({"id": np.concatenate([ids[probe], ids[~probe]]),
                             "n": np.concatenate([near.sum(axis=1), near.sum(axis=0) * core[~probe]])})

    return count


def near_vectors(vectors: DataFrame, least: float = 0.9, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``least``.

    One row per vector: ``vec_id``, ``n_links`` (vectors linked with it directly), ``component_id``
    (the smallest id reachable over links) and ``kept`` (whether that is its own).
    """
    rows = stored(usable(vectors, key, vector))
    groups = _groups(rows, least)

    members = groups.join(rows, "id")
    centres = members.where("id = component").select("component", F.col("vector").alias("centre"))
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda s, x: s + x)
    # Two vectors within half the angle of a third are within the whole angle of each other.
    half = ((1 + least) / 2) ** 0.5 + 1e-9
    members = stored(members.join(centres, "component").withColumn(
        "core", dot("vector", "centre") >= half * F.sqrt(dot("vector", "vector") * dot("centre", "centre"))).drop("centre"))
    sizes = members.groupBy("component").agg(F.count_if("core").alias("in_core"), F.count_if(~F.col("core")).alias("outside"),
                                             F.count("*").alias("size"))
    own = lambda n: F.pmod(F.xxhash64("id"), F.ceil(F.col(n) / BLOCK))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col(n) / BLOCK) - 1))
    open_groups = members.join(sizes.where("outside > 0"), "component")
    probes = open_groups.where("NOT core").withColumn("i", own("outside")).withColumn("j", each("size"))
    others = open_groups.withColumn("j", own("size")).withColumn("i", each("outside"))
    counted = (probes.withColumn("probe", F.lit(True)).unionByName(others.withColumn("probe", F.lit(False)))
               .select("component", "i", "j", "id", "vector", "core", "probe").groupBy("component", "i", "j")
               .applyInPandas(_count(least), "id long, n long").groupBy("id").agg(F.sum("n").alias("n")))
    links = (members.select("id", "component", "core").join(sizes.select("component", "in_core"), "component")
             .join(counted, "id", "left").select(
        F.col("id").alias(key), "component", (F.when(F.col("core"), F.col("in_core") - 1).otherwise(0)
                                              + F.coalesce("n", F.lit(0))).alias("n")))
    return vectors.select(key).join(links, key, "left").select(
        F.col(key).alias("vec_id"), F.coalesce("n", F.lit(0)).alias("n_links"),
        F.coalesce("component", key).alias("component_id"), F.coalesce(F.col("component") == F.col(key), F.lit(True)).alias("kept"))
