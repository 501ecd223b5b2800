"""A growing table landed a piece at a time, each run taking only what is new.

A run reads the rows above the highest key landed so far, writes them as a piece of
its own and then publishes the piece together with the highest key in it.  Data and
mark become visible in one step: a run that dies before that leaves nothing behind that
readers or the next run would take into account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from landfall.functions.days import check_day
from landfall.operators.changes import VersionedTable

PIECES = "piece bigint, dt string, highest bigint, landed_rows bigint"


class IncrementalLanding:
    """Pieces of a table under ``root``, by the run day ``dt`` that landed them; ``key`` only grows."""

    def __init__(self, spark: SparkSession, root: str, key: str = "id"):
        self.spark, self.root, self.key = spark, root.rstrip("/"), key
        self._published = VersionedTable(spark, f"{self.root}/runs")

    def runs(self) -> DataFrame:
        """One row per piece: its run day, the highest key in it and its number of rows."""
        published = self._published.read()
        return self.spark.createDataFrame([], PIECES) if published is None else published

    def land(self, table: DataFrame, day: str) -> int:
        """Land the rows of ``table`` above the highest landed key under run day ``day``; return how many.

        The condition on the key is pushed into the read, also over JDBC.
        """
        runs = self.runs()
        mark = runs.agg(F.max("highest")).first()[0]
        piece = (runs.agg(F.max("piece")).first()[0] or 0) + 1
        new = table.where(F.col(self.key).isNotNull() if mark is None else F.col(self.key) > mark)
        path = f"{self.root}/piece={piece}"
        new.write.mode("overwrite").parquet(path)
        # Counted in what was written, as the table may have grown since.
        landed = self.spark.read.schema(new.schema).parquet(path).agg(F.max(self.key), F.count("*")).first()
        if landed[1]:
            self._published.write(runs.unionByName(self.spark.createDataFrame(
                [(piece, check_day(day), *landed)], PIECES)).coalesce(1))
        return landed[1]

    def read(self) -> DataFrame | None:
        """All landed rows with ``dt``, the run day that landed them; None before the first row."""
        runs = self.runs()
        pieces = [r["piece"] for r in runs.collect()]
        if not pieces:
            return None
        rows = self.spark.read.option("basePath", self.root).parquet(*[f"{self.root}/piece={p}" for p in pieces])
        return rows.join(F.broadcast(runs.select("piece", "dt")), "piece").select(
            "dt", *[c for c in rows.columns if c != "piece"])
