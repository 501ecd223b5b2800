"""Pairs of items that the same owners hold, counted without gathering an owner's items in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Items of one owner that are paired in one go, about.
TOGETHER = 500


def shared_pairs(held: DataFrame, owner: str, item: str, least: int, together: int = TOGETHER) -> DataFrame:
    """``first, second, owners``: every two items that at least ``least`` owners hold both of.

    ``held`` has one row per owner and item.  Items that fewer than ``least`` owners hold are dropped
    before anything is paired, as no pair with them can count.  An owner of very many items has them dealt
    to blocks; every two blocks are paired by themselves, wherever Spark puts them.
    """
    common = held.groupBy(item).agg(F.count("*").alias("_owners")).where(F.col("_owners") >= least)
    kept = held.join(common, item, "left_semi").select(F.col(owner).alias("owner"), F.col(item).alias("item"))
    blocks = kept.groupBy("owner").agg(F.ceil(F.count("*") / together).alias("blocks"))
    dealt = (kept.join(blocks, "owner").withColumn("block", F.pmod(F.xxhash64("item"), F.col("blocks")))
             .groupBy("owner", "blocks", "block").agg(F.collect_list("item").alias("items")))
    left = dealt.select("owner", F.col("block").alias("a"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("b"),
                        F.col("items").alias("left"))
    right = dealt.select("owner", F.explode(F.sequence(F.lit(0), "block")).alias("a"), F.col("block").alias("b"),
                         F.col("items").alias("right"))
    pairs = (left.join(right, ["owner", "a", "b"])
             .select("a", "b", "right", F.explode("left").alias("one")).select("a", "b", "one", F.explode("right").alias("other"))
             # Within one block every pair comes twice and each item meets itself.
             .where("a < b OR one < other"))
    return (pairs.groupBy(F.least("one", "other").alias("first"), F.greatest("one", "other").alias("second"))
            .agg(F.count("*").alias("owners")).where(F.col("owners") >= least))
