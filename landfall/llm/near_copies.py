"""Near-duplicate texts by fast similarity sketching, banding and exact verification.

A text is the set of its distinct runs of five words.  Equal sets are joined
first and then treated as one.  A sketch has a fixed number of bins.  In each
round every element is hashed to one bin, later rounds giving larger values,
and a bin keeps its smallest value; the rounds end once every bin is filled.
After as many rounds as there are bins, each further round fills one bin of its
own, so all fill for certain, and the share of equal bins estimates the Jaccard
similarity with the concentration of independent samples.

Sets that agree in a whole band of bins are candidates.  A band has as many bins as
leave no more than ``MISSED`` of the pairs at the wanted similarity without a common
band.  Candidates are compared in
two steps, always on the full sets.  Each set is first compared with one leader
of its bucket.  Where a bucket then still holds several components, the sets outside
the leader's component are compared with every other one.  So every pair that
shares a bucket is either in one component already or has been compared, and a
bucket of thousands of copies costs a comparison for each, not for each pair.
Large buckets are compared in blocks.

A text with fewer than five words is one element.  Null texts and those without
words have an empty set and are linked with nothing.  Rows with a null id are compared like
all others; where no row of a group has an id, its ``component_id`` is null and all are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from landfall.llm.graph import components
from landfall.llm.tables import release_memory, stored

WORDS = 5
BINS = 200
#: Share of the pairs right at the wanted similarity that may agree in no band.
MISSED = 0.002
#: Sets of a bucket that one comparison task holds on either side.
BLOCK = 500
#: Texts whose sets a worker holds at once.
TOGETHER = 1000

MIX, SHIFT, LOW = np.uint64(0x9E3779B97F4A7C15), np.uint64(32), np.uint64(0xFFFFFFFF)
SEEDS = np.random.default_rng(5).integers(1, 2**63, 2 * BINS + 8, dtype=np.uint64) | np.uint64(1)
EMPTY = np.uint64(2**64 - 1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of five words, in lower-case ASCII letters."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    one = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - WORDS + 1
    runs = one[:n].copy()
    for i in range(1, WORDS):
        runs *= MIX
        runs ^= runs >> SHIFT
        runs += one[i:i + n]
    return np.unique(runs)


def sketch(items: np.ndarray) -> np.ndarray:
    """The smallest value that any element of a non-empty set has in each bin."""
    bins = np.full(BINS, EMPTY)
    for turn in range(2 * BINS):
        h = (items ^ SEEDS[turn]) * MIX
        h ^= h >> SHIFT
        h *= SEEDS[turn]
        value = (h & LOW) | np.uint64(turn << 32)
        if turn < BINS:
            np.minimum.at(bins, (((h >> SHIFT) * np.uint64(BINS)) >> SHIFT).astype(np.int64), value)
        else:
            bins[turn - BINS] = min(bins[turn - BINS], value.min())
        if bins.max() != EMPTY:
            break
    return bins


def band_rows(percent: int) -> int:
    """Bins in a band, the most that find pairs of a similarity of ``percent`` hundredths."""
    return max((n for n in range(1, BINS + 1) if (1 - (percent / 100) ** n) ** (BINS // n) <= MISSED), default=1)


def band_keys(bins: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit key for each band of ``rows`` bins, different between bands."""
    bands = BINS // rows
    keys = (bins[:bands * rows].reshape(bands, rows) * SEEDS[-rows:]).sum(axis=1, dtype=np.uint64) + SEEDS[:bands]
    keys ^= keys >> SHIFT
    return (keys * MIX).view(np.int64)


def _small(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The batches in small parts; what they took is given back at the end."""
    for batch in batches:
        for at in range(0, len(batch), TOGETHER):
            yield batch.iloc[at:at + TOGETHER]
    release_memory()


def _sketches(rows: int):
    def sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _small(batches):
            sets = [shingles(t) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "row_key": batch["row_key"], "n_shingles": [len(s) for s in sets],
                "set_id": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "bands": [band_keys(sketch(s), rows) if len(s) else None for s in sets]})
    return sketches


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in _small(batches):
        items = [shingles(t).tobytes() for t in batch["text"]]
        # Different rows may, very rarely, share a key.
        own = [xxhash.xxh3_128_digest(s) == bytes(k) for s, k in zip(items, batch["set_id"])]
        yield pd.DataFrame({"set_id": batch["set_id"], "items": items})[own]


def _compare(percent: int):
    def similar(group: pd.DataFrame) -> pd.DataFrame:
        """Links between probes and the other sets, one for each probe and component."""
        found = []
        sets = [np.frombuffer(s, np.uint64) for s in group["items"]]
        probe, ids, parts = group["probe"].to_numpy(), group["set_id"].tolist(), group["component"].tolist()
        others = np.flatnonzero(~probe)
        if len(others):
            sizes = np.array([len(sets[i]) for i in others])
            joined = np.concatenate([sets[i] for i in others])
            firsts = np.cumsum(sizes) - sizes
            for p in np.flatnonzero(probe):
                at = np.minimum(np.searchsorted(sets[p], joined), len(sets[p]) - 1)
                common = np.add.reduceat((sets[p][at] == joined).astype(np.int64), firsts)
                close = 100 * common >= percent * (sizes + len(sets[p]) - common)
                linked = {parts[i]: ids[i] for i in others[close] if parts[i] != parts[p]}
                found += [(ids[p], other) for other in linked.values()]
        return pd.DataFrame(found, columns=["a", "b"])
    return similar


def _links(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links among the members of groups, given as ``group``, ``set_id``, ``component`` and ``probe``.

    Every probe meets every other member.  Both sides are dealt into blocks.
    """
    sizes = rows.groupBy("group").agg(F.ceil(F.count_if("probe") / BLOCK).alias("probes"),
                                      F.ceil(F.count_if(~F.col("probe")) / BLOCK).alias("others"))
    own = lambda n: F.pmod(F.xxhash64("set_id"), F.col(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    sized = rows.join(sizes.where("probes > 0 AND others > 0"), "group")
    dealt = (sized.where("probe").withColumn("i", own("probes")).withColumn("j", each("others"))
             .unionByName(sized.where("NOT probe").withColumn("j", own("others")).withColumn("i", each("probes"))))
    return (dealt.join(sets, "set_id").select("group", "i", "j", "set_id", "component", "probe", "items")
            .groupBy("group", "i", "j").applyInPandas(_compare(percent), "a binary, b binary"))


def near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of texts linked by a Jaccard similarity of at least ``percent`` hundredths.

    One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links) and ``kept`` (whether that is its own).
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    sketches = stored(docs.mapInPandas(
        _sketches(band_rows(percent)), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row_key long, n_shingles long, "
                                       "set_id binary, bands array<long>"))
    classes = sketches.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.any_value("bands").alias("bands"))
    in_bands = stored(classes.select("set_id", F.explode("bands").alias("band")))
    buckets = in_bands.groupBy("band").agg(
        F.min("set_id").alias("leader"), F.count("*").alias("n"),
        F.sum(F.xxhash64("set_id").cast("decimal(38,0)")).alias("members")).where("n > 1")
    # Bands that gather the same sets are one bucket.
    buckets = buckets.groupBy("leader", "n", "members").agg(F.min("band").alias("band")).select("band", "leader")
    shared = stored(in_bands.join(buckets, "band"))

    some_text = (sketches.select("row_key", "set_id")
                 .join(shared.select("set_id").distinct(), "set_id").groupBy("set_id").agg(F.min("row_key").alias("row_key")))
    # Repeated rows share a key, but a set is stored once.
    sets = stored(docs.join(some_text, "row_key").mapInPandas(_sets, "set_id binary, items binary").dropDuplicates(["set_id"]))

    pairs = shared.where("set_id <> leader").select("leader", "set_id").distinct()
    stars = pairs.select(F.col("leader").alias("group"), "set_id", F.lit(False).alias("probe")).unionByName(
        pairs.select(F.col("leader").alias("group"), F.col("leader").alias("set_id"), F.lit(True).alias("probe")).distinct())
    links = stored(_links(stars.withColumn("component", F.col("set_id")), sets, percent))
    groups = components(links)

    # Members outside their leader's component meet all others of the bucket.
    label = lambda c, name: groups.select(F.col("id").alias(c), F.col("component").alias(name))
    told = (shared.join(label("set_id", "own"), "set_id", "left").join(label("leader", "led"), "leader", "left")
            .select(F.col("band").alias("group"), "set_id", F.coalesce("own", "set_id").alias("component"),
                    F.coalesce("led", "leader").alias("led")))
    told = stored(told.withColumn("probe", F.col("component") != F.col("led")))
    mixed = told.groupBy("group").agg(F.count_if("probe").alias("out"), F.count("*").alias("n")).where("out > 0 AND n > 2")
    rest = told.drop("led").join(mixed.select("group"), "group")
    # Probes are also members that other probes meet.
    rest = rest.where("probe").unionByName(rest.withColumn("probe", F.lit(False)))
    more = _links(rest, sets, percent)
    groups = components(stored(links.unionByName(more)))

    named = classes.select("set_id", "first_id").join(label("set_id", "component"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    firsts = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_set = named.join(firsts, "component").select("set_id", "component_id")
    return sketches.drop("bands", "row_key").join(by_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
