"""Dense ranks within groups, computed without sorting a whole group in one task.

A window ``dense_rank() OVER (PARTITION BY g ORDER BY v DESC)`` sorts each
group in a single task.  Here the distinct ``(g, v)`` pairs are range
partitioned on ``(g, v)`` across many tasks, so a large group is spread over
several ordered partitions.  Each partition ranks its own values; a small
table of per-(partition, group) counts gives every partition its offset
within the group, and the rank is offset plus local rank.  The partitioned
values are stored first, so that both uses see the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from landfall.session import shared_root


def dense_rank_desc(df: DataFrame, group: str, value: str, partitions: int | None = None,
                    rank: str = "rank") -> DataFrame:
    """``df`` with ``rank``: the dense rank of ``value`` (largest first) within ``group``.

    Rows whose ``value`` is null get no rank (null).
    """
    shared_root(df.sparkSession)
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    values = df.select(group, value).where(F.col(value).isNotNull()).distinct()
    ranged = (values.repartitionByRange(n, F.col(group).asc_nulls_first(), F.col(value).desc())
              .withColumn("_pid", F.spark_partition_id()).checkpoint())
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", group).orderBy(F.col(value).desc())))
    counts = local.groupBy("_pid", group).agg(F.count("*").alias("_c"))
    before = F.sum("_c").over(Window.partitionBy(group).orderBy("_pid")
                              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (counts.withColumn("_offset", F.coalesce(before, F.lit(0))).drop("_c")
               .withColumnRenamed(group, "_g"))
    # Null-safe joins: a null group is a group of its own.
    ranks = (local.join(offsets, (local["_pid"] == offsets["_pid"]) & local[group].eqNullSafe(offsets["_g"]))
             .select(F.col(group).alias("_g"), F.col(value).alias("_v"),
                     (F.col("_offset") + F.col("_local")).cast("int").alias(rank)))
    out = df.join(ranks, df[group].eqNullSafe(ranks["_g"]) & (df[value] == ranks["_v"]), "left")
    return out.drop("_g", "_v")


def top_k_per_group(df: DataFrame, group: str, order: list, k: int, key: str, buckets: int = 64,
                    rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each ``group`` by ``order`` (a total order), ranked 1 to ``k``.

    Rows are first cut to the top ``k`` within ``buckets`` hash buckets of
    ``key`` per group, in parallel; every row of a group's true top ``k`` is
    in its bucket's top ``k``, so ranking the at most ``buckets * k``
    survivors per group gives the exact answer without sorting a whole
    group in one task.
    """
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))
    local = Window.partitionBy(group, "_bucket").orderBy(*order)
    survivors = (df.withColumn("_bucket", bucket)
                 .withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
                 .drop("_bucket", "_r"))
    final = Window.partitionBy(group).orderBy(*order)
    return survivors.withColumn(rank, F.row_number().over(final)).where(F.col(rank) <= k)
