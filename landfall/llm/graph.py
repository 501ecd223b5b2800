"""Connected components of links between records."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from landfall.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every end of the links ``a``, ``b``.

    In each round a record takes the smallest label among its neighbours, then the label of
    that label, so the number of rounds grows with the logarithm of the longest path at most
    in practice.  Labels are stored after each round.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                  .where("a <> b").distinct())
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")))
    while True:
        near = (both.join(labels, both["b"] == labels["id"]).groupBy(F.col("a").alias("id"))
                .agg(F.min("component").alias("near")))
        least = labels.join(near, "id").select(
            "id", F.col("component").alias("was"), F.least("component", "near").alias("low"))
        next_labels = stored(least.join(labels.select(F.col("id").alias("low"), F.col("component").alias("its")), "low")
                             .select("id", "was", F.least("low", "its").alias("component")))
        if next_labels.where("was <> component").isEmpty():
            return next_labels.drop("was")
        labels = next_labels.drop("was")
