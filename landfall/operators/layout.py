"""Output layout: file counts and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def compact(df: DataFrame, files: int = 1, shuffle: bool = True) -> DataFrame:
    """Lay ``df`` out as ``files`` partitions, so a write gives ``files`` part files.

    With ``shuffle`` (the default) upstream work stays parallel and rows are
    dealt in turn by their running number, so every file gets rows when there
    are at least ``files`` of them.  Numbering first counts the rows of each
    input partition, which reads the input twice; a single file needs no
    numbers.  Without ``shuffle`` partitions are merged in place, which is
    cheaper but runs everything upstream in ``files`` tasks.
    """
    if files < 1:
        raise ValueError("files must be at least 1")
    if not shuffle:
        return df.coalesce(files)
    if files == 1:
        return df.repartition(1)
    sizes = df.select(F.spark_partition_id().alias("_part")).groupBy("_part").agg(F.count("*").alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    # The low 33 bits of the id are the row's index in its partition.
    index = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    numbered = df.select("*", F.spark_partition_id().alias("_part"), index.alias("_index"))
    # ``starts`` has one row per input partition, so it is always small enough to broadcast.
    placed = numbered.join(F.broadcast(starts), "_part", "left")
    target = F.pmod(F.coalesce("_start", F.lit(0)) + F.col("_index"), F.lit(files)).cast("int")
    return placed.repartitionById(files, target).select(*[F.col(f"`{c}`") for c in df.columns])


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows Spark reaches, in no set order (a bounded peek)."""
    return df.limit(n)
