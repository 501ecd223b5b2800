"""An offset audit of every topic partition, kept current by a stream.

The state is the unbroken runs of offsets received so far and a few totals per
partition.  Messages may arrive in any order and again: an offset that lies in a
known run is a redelivery, one that lies outside extends, joins or adds runs.  The
state therefore depends on the set of messages alone, not on their order or batches.

Batch ``n`` writes version ``n + 1`` of the state from the newest version up to ``n``, so a
batch that is repeated after a restart counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from landfall.operators.changes import VersionedTable
from landfall.operators.offsets import MESSAGE, PARTITION, gaps, merge_runs, offset_runs, outside_runs

RUNS = "topic string, partition int, first bigint, last bigint"
TOTALS = ("topic string, partition int, received bigint, first_ts timestamp, last_ts timestamp, "
          "empty_values bigint")
REVEALED = "batch bigint, topic string, partition int, first_missing bigint, last_missing bigint"


class PartitionAudit:
    """The audit stored under ``root``: state, and the gaps that each batch revealed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._runs = VersionedTable(spark, f"{self.root}/runs")
        self._totals = VersionedTable(spark, f"{self.root}/totals")

    def _read(self, table: VersionedTable, schema: str, version: int | None = None) -> DataFrame:
        stored = table.read(version)
        return self.spark.createDataFrame([], schema) if stored is None else stored

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch (a ``foreachBatch`` function)."""
        runs, totals = self._read(self._runs, RUNS, batch_id), self._read(self._totals, TOTALS, batch_id)
        empty = F.col("value").isNull() | (F.length("value") == 0)
        # One row per offset; redeliveries are copies.
        messages = batch.groupBy(*MESSAGE).agg(
            F.count("*").alias("received"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
            F.max(empty).alias("empty")).persist()
        try:
            now = merge_runs(runs.unionByName(offset_runs(messages)))
            self._write_revealed(gaps(now), runs, batch_id)
            self._runs.write(now, batch_id + 1)
            new_empty = outside_runs(messages.where("empty"), runs).withColumn("empty_values", F.lit(1))
            added = messages.withColumn("empty_values", F.lit(0)).select(*totals.columns).unionByName(
                new_empty.select(*PARTITION, F.lit(0).alias("received"), "first_ts", "last_ts", "empty_values"))
            self._totals.write(totals.unionByName(added).groupBy(*PARTITION).agg(
                F.sum("received").alias("received"), F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"), F.sum("empty_values").alias("empty_values")), batch_id + 1)
        finally:
            messages.unpersist()
        self._runs.prune()
        self._totals.prune()

    def _write_revealed(self, found: DataFrame, before: DataFrame, batch_id: int) -> None:
        """Store the gaps that lie beyond all offsets known before; others are what is left of older gaps."""
        span = before.groupBy(*PARTITION).agg(F.min("first").alias("_lowest"), F.max("last").alias("_highest"))
        new = F.col("_lowest").isNull() | (F.col("first_missing") > F.col("_highest")) | (
            F.col("last_missing") < F.col("_lowest"))
        found.join(span, PARTITION, "left").where(new).select(
            *PARTITION, "first_missing", "last_missing").write.mode("overwrite").parquet(
            f"{self.root}/revealed/batch={batch_id}")

    def revealed(self) -> DataFrame:
        """Every gap with the ``batch`` that revealed it, as long as it was then."""
        return self.spark.read.schema(REVEALED).parquet(f"{self.root}/revealed")

    def open_gaps(self) -> DataFrame:
        """The gaps that are still open."""
        return gaps(self._read(self._runs, RUNS))

    def table(self) -> DataFrame:
        """One row per topic partition, as of the last complete batch."""
        totals = self._totals.versions()
        version = totals[-1] if totals else None
        per_run = F.col("last") - F.col("first") + 1
        offsets = self._read(self._runs, RUNS, version).groupBy(*PARTITION).agg(
            F.sum(per_run).alias("messages"), F.min("first").alias("min_offset"), F.max("last").alias("max_offset"),
            (F.count("*") - 1).alias("gaps"))
        return offsets.join(self._read(self._totals, TOTALS, version), PARTITION).select(
            *PARTITION, "messages", (F.col("received") - F.col("messages")).alias("redelivered"), "min_offset",
            "max_offset", (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing_offsets"),
            "gaps", "first_ts", "last_ts", "empty_values")
