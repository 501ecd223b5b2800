"""Few Parquet files for each finished day of a stream's landing.

A stream leaves files for every micro-batch.  A day is finished once a later one has
landed.  Compaction writes a finished day anew as a few Parquet files and then
publishes, for all such days at once, which files hold them.  Until then readers see
the day as it was, so a run that dies changes nothing and is simply repeated.

Landed files are listed through the sink's commit log, so files of a batch that never
committed don't count.  They stay where they are, as the log still names them: a day
for which more files have landed since is written anew from all of them.
"""

from __future__ import annotations

from collections import Counter
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from landfall.operators.changes import VersionedTable

DAYS = "day string, landed_files bigint, version bigint"


class CompactedLanding:
    """The landing at ``landed`` with its finished days compacted under ``root``.

    ``schema`` is that of the landed rows, with the text column ``dt`` by which they are partitioned.
    """

    def __init__(self, spark: SparkSession, landed: str, root: str, schema: T.StructType, fmt: str = "json"):
        self.spark, self.landed, self.root, self.schema, self.fmt = spark, landed, root.rstrip("/"), schema, fmt
        self._published = VersionedTable(spark, f"{self.root}/days")

    def _landed(self) -> DataFrame:
        return self.spark.read.schema(self.schema).format(self.fmt).load(self.landed)

    def days(self) -> dict[str, tuple[int, int]]:
        """Compacted days: how many landed files each holds, and the version that holds it."""
        published = self._published.read()
        return {r["day"]: (r["landed_files"], r["version"]) for r in published.collect()} if published else {}

    def compact(self, files: int = 1) -> list[str]:
        """Write every finished day that has new files as at most ``files`` Parquet files; return those days."""
        landed = self._landed()
        found = Counter(unquote(name.split("/dt=")[1].split("/")[0]) for name in landed.inputFiles())
        known = self.days()
        changed = sorted(day for day, n in found.items() if day < max(found) and known.get(day, (0, 0))[0] != n)
        if not changed:
            return []
        version = max((v for _, v in known.values()), default=0) + 1
        # A day's rows are dealt to ``files`` tasks at most, and each task writes one file a day.
        share = F.pmod(F.xxhash64(*[c for c in self.schema.names if c != "dt"]), F.lit(files))
        (landed.where(F.col("dt").isin(changed)).repartition("dt", share)
         .write.mode("overwrite").partitionBy("dt").parquet(f"{self.root}/v={version}"))
        known.update((day, (found[day], version)) for day in changed)
        self._published.write(self.spark.createDataFrame([(d, *k) for d, k in known.items()], DAYS).coalesce(1))
        return changed

    def read(self) -> DataFrame:
        """All rows, with ``compacted`` true for those of compacted days."""
        days = self.days()
        rest = self._landed().where(~F.col("dt").isin(list(days))).withColumn("compacted", F.lit(False))
        if not days:
            return rest
        folders = [f"{self.root}/v={version}/dt={day}" for day, (_, version) in days.items()]
        finished = self.spark.read.schema(self.schema).option("basePath", self.root).parquet(*folders)
        return finished.select(*self.schema.names, F.lit(True).alias("compacted")).unionByName(rest)
