"""Exact stratified sampling without sorting whole strata in one task.

Every row gets a seeded 64-bit hash of its identity; a stratum's sample is
its ``ceil(fraction * n)`` rows with the smallest hashes (a uniformly random
subset, repeatable for a seed).  To find them, rows are counted per
(stratum, hash prefix) with partial aggregation; a running count over the
small prefix table shows which prefixes the sample reaches and how many rows
it takes of each, and only the rows of those prefixes are ranked, each prefix
apart.  A stratum holding a large share of the data is thus split across many
tasks.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window, functions as F


def stratified_sample(df: DataFrame, stratum: str, fraction: float, seed: int,
                      identity: list[str], prefix_bits: int = 12) -> DataFrame:
    """Rows of ``df``: exactly ``ceil(fraction * n)`` per stratum of ``n`` rows."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in identity])
    rows = df.withColumn("_h", h).withColumn("_p", F.shiftright(F.col("_h"), 64 - prefix_bits))
    counts = rows.groupBy(stratum, "_p").agg(F.count("*").alias("_c"))
    w = Window.partitionBy(stratum).orderBy("_p")
    need = F.ceil(F.sum("_c").over(Window.partitionBy(stratum)).cast("decimal(38,0)")
                  * F.lit(Decimal(str(fraction))))
    before = F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, -1))
    plan = (counts.withColumn("_need", need).withColumn("_before", F.coalesce(before, F.lit(0)))
            .where(F.col("_before") < F.col("_need"))
            .select(stratum, "_p", F.least(F.col("_c"), F.col("_need") - F.col("_before"))
                    .cast("long").alias("_take")))
    rank = F.row_number().over(Window.partitionBy(stratum, "_p").orderBy("_h", *identity))
    return (rows.join(plan, [stratum, "_p"]).withColumn("_r", rank).where(F.col("_r") <= F.col("_take"))
            .drop("_h", "_p", "_r", "_take"))
