"""Erasing single rows from dated JSON Lines snapshots that have long been landed.

All landed days are searched in one pass.  Only days that hold a match are written anew,
and the lines that stay are copied as they are, not parsed and encoded again.

A day can't be replaced in one step, so an erasure first writes what remains of all
affected days into a folder of its own and then a plan that names these days.  Once the plan is
complete, each day is replaced from there.  A run that dies before that has
changed nothing; one that dies later is completed by the next, which begins with the
plan it finds.  In the end the copies are emptied, so they keep nobody's data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from landfall.functions.days import check_day
from landfall.paths import exists, list_names

PLAN = "day string, erased bigint"


def _replace(lines: DataFrame, path: str) -> None:
    lines.select("value").write.mode("overwrite").option("lineSep", "\n").text(path)


class SnapshotErasure:
    """Erasures from the snapshots ``root/dataset/<day>.json``; its own files go to ``root/erasure/dataset``."""

    def __init__(self, spark: SparkSession, root: str, dataset: str):
        self.spark = spark
        self.snapshots = f"{root.rstrip('/')}/{dataset}"
        self._work = f"{root.rstrip('/')}/erasure/{dataset}"

    def days(self) -> list[str]:
        """The landed days."""
        names = list_names(self.spark, self.snapshots)
        return sorted(check_day(name.removesuffix(".json")) for name in names if name.endswith(".json"))

    def _lines(self, days: list[str], field: str, normal) -> DataFrame:
        """Every line (``value``) of these days with its ``day`` and the ``wanted`` form of its ``field``."""
        lines = self.spark.read.option("lineSep", "\n").text([f"{self.snapshots}/{day}.json" for day in days])
        day = F.regexp_extract(F.col("_metadata.file_path"), r"/(\d{8})\.json/[^/]*$", 1)
        return lines.select("value", day.alias("day"),
                            normal(F.from_json("value", f"`{field}` string")[field]).alias("wanted"))

    def erase(self, requests: DataFrame, field: str, normal=lambda c: c) -> dict[str, int]:
        """Erase all rows whose ``field`` equals that of a request; return how many each changed day lost.

        ``normal`` brings both sides into the form in which they are compared.  Null matches nothing, and
        requests without a match are no error.  Days that an earlier, interrupted run had
        planned are completed first and counted as well.
        """
        erased = self.complete()
        days = self.days()
        if not days:
            return erased
        asked = requests.select(normal(F.col(field)).alias("wanted")).where("wanted IS NOT NULL").distinct()
        lines = self._lines(days, field, normal)
        found = {r["day"]: r["count"] for r in lines.join(asked, "wanted", "left_semi").groupBy("day").count().collect()}
        if found:
            kept = self._lines(sorted(found), field, normal).join(asked, "wanted", "left_anti")
            (kept.select("value", "day").write.mode("overwrite").option("lineSep", "\n").partitionBy("day")
             .text(f"{self._work}/kept"))
            self._plan(found)
            self.complete()
        return {day: erased.get(day, 0) + found.get(day, 0) for day in sorted({*erased, *found})}

    def _plan(self, days: dict[str, int]) -> None:
        self.spark.createDataFrame(list(days.items()), PLAN).coalesce(1).write.mode("overwrite").parquet(f"{self._work}/plan")

    def complete(self) -> dict[str, int]:
        """Replace the days of a complete plan, if there is one; return how many rows each loses."""
        if not exists(self.spark, f"{self._work}/plan/_SUCCESS"):
            return {}
        planned = {r["day"]: r["erased"] for r in self.spark.read.schema(PLAN).parquet(f"{self._work}/plan").collect()}
        if planned:
            kept = self.spark.read.schema("value string, day string").option("lineSep", "\n").text(f"{self._work}/kept")
            for day in sorted(planned):
                _replace(kept.where(F.col("day") == day), f"{self.snapshots}/{day}.json")
            self._plan({})
        _replace(self.spark.createDataFrame([], "value string"), f"{self._work}/kept")
        return planned
