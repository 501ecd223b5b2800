"""Change data between snapshots: diffs, version history and upserts.

Snapshots are compared by a key with one shuffle join; every column is
compared null-safely, so null equals null and text is compared exactly.
Upserts write a new version of a stored table instead of rewriting it in
place, so a failed or repeated merge never leaves a half-written table.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from landfall import paths


def _prefixed(df: DataFrame, key: str, prefix: str) -> DataFrame:
    return df.select(F.col(key), *[F.col(c).alias(prefix + c) for c in df.columns if c != key],
                     F.lit(True).alias(prefix + "_present"))


def _joined(old: DataFrame, new: DataFrame, key: str) -> tuple[DataFrame, list[str], Column]:
    cols = [c for c in old.columns if c != key]
    j = _prefixed(old, key, "o_").join(_prefixed(new, key, "n_"), key, "full_outer")
    same = reduce(lambda a, b: a & b, [F.col("o_" + c).eqNullSafe(F.col("n_" + c)) for c in cols],
                  F.lit(True))
    return j, cols, same


def snapshot_changes(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """``key, change`` for every key inserted, deleted or updated between two snapshots."""
    j, _, same = _joined(old, new, key)
    in_old = F.col("o__present").isNotNull()
    in_new = F.col("n__present").isNotNull()
    change = (F.when(in_old & ~in_new, "deleted")
              .when(~in_old & in_new, "inserted")
              .when(~same, "updated"))
    return j.select(key, change.alias("change")).where(F.col("change").isNotNull())


def version_history(old: DataFrame, new: DataFrame, old_from: dt.date, new_from: dt.date,
                    key: str = "id") -> DataFrame:
    """Type-2 history of two snapshots: one row per version with validity dates.

    A key present and unchanged in both keeps one open version from
    ``old_from``; a changed key closes its old version at ``new_from`` and
    opens a new one; a vanished key closes at ``new_from``.
    """
    j, cols, same = _joined(old, new, key)
    in_old = F.col("o__present").isNotNull()
    in_new = F.col("n__present").isNotNull()
    unchanged = in_old & in_new & same
    no_date = F.lit(None).cast("date")

    def version(prefix: str, valid_from, valid_to) -> Column:
        return F.struct(*[F.col(prefix + c).alias(c) for c in cols],
                        F.lit(valid_from).alias("valid_from"), valid_to.alias("valid_to"))

    old_v = F.when(in_old, version("o_", old_from, F.when(unchanged, no_date).otherwise(F.lit(new_from))))
    new_v = F.when(in_new & ~unchanged, version("n_", new_from, no_date))
    versions = F.filter(F.array(old_v, new_v), lambda v: v.isNotNull())
    out = j.select(key, F.inline(versions))
    return out.withColumn("is_current", F.col("valid_to").isNull())


class VersionedTable:
    """A table stored as numbered, immutable versions ``path/v=<n>/``.

    Readers take the newest complete version (one with ``_SUCCESS``);
    writers add a new version.  Writing version ``n`` again replaces it, so a
    replayed step is harmless.
    """

    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet"):
        self.spark, self.path, self.fmt = spark, path.rstrip("/"), fmt
        self._written: list[int] = []

    def versions(self) -> list[int]:
        out = []
        for name in paths.list_names(self.spark, self.path):
            if name.startswith("v=") and paths.exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                out.append(int(name[2:]))
        return sorted(out)

    def read(self, version: int | None = None) -> DataFrame | None:
        """The given version, or the newest at or below it; None if there is none."""
        vs = [v for v in self.versions() if version is None or v <= version]
        if not vs:
            return None
        return self.spark.read.format(self.fmt).load(f"{self.path}/v={vs[-1]}")

    def write(self, df: DataFrame, version: int | None = None) -> int:
        if version is None:
            vs = self.versions()
            version = vs[-1] + 1 if vs else 0
        df.write.mode("overwrite").format(self.fmt).save(f"{self.path}/v={version}")
        if version not in self._written:
            self._written.append(version)
        return version

    def prune(self, keep: int = 3) -> None:
        """Drop versions this object wrote, except the newest ``keep`` of all versions.

        Versions written by other runs are never touched, so a long-running
        stream does not pile up versions, while earlier history stays.
        """
        newest = self.versions()[-keep:]
        for v in list(self._written):
            if v not in newest and v < max(newest, default=v + 1):
                paths.remove_tree(self.spark, f"{self.path}/v={v}")
                self._written.remove(v)


def upsert(target: DataFrame | None, updates: DataFrame, key: str,
           newer: Column | None = None) -> DataFrame:
    """Merge ``updates`` into ``target`` by ``key``.

    New keys are inserted; matched keys take the update's row, or, when
    ``newer`` (a condition over ``n_`` and ``o_`` prefixed columns) is given,
    only when it holds.  Keys absent from the updates stay as they were.
    """
    if target is None:
        return updates
    cols = [c for c in target.columns if c != key]
    j = _prefixed(target, key, "o_").join(_prefixed(updates, key, "n_"), key, "full_outer")
    take_new = F.col("n__present").isNotNull()
    if newer is not None:
        take_new = take_new & (F.col("o__present").isNull() | newer)
    return j.select(key, *[F.when(take_new, F.col("n_" + c)).otherwise(F.col("o_" + c)).alias(c)
                           for c in cols])
