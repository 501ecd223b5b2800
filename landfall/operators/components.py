"""Connected components of records linked through shared key values.

Records and key values form a bipartite graph.  Each round every key value
takes the smallest label among its records and every record takes the
smallest label among its key values, followed by one pointer jump (a label
takes its own label's label).  Labels only decrease, so the loop ends when a
round changes nothing.  All steps are partially aggregated group-bys and
joins, so a key value shared by a large share of the records is combined
map-side instead of landing in one task.  Each round's labels are
checkpointed to keep the plan short.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from landfall.session import shared_root


def link_components(records: DataFrame, id_col: str, keys: list[Column]) -> DataFrame:
    """``id, component`` for every record linked to at least one other.

    ``keys`` are link expressions; two records are linked when some key
    expression is non-null and equal for both.  ``component`` is the
    smallest id of the record's connected group.
    """
    spark = records.sparkSession
    shared_root(spark)
    edges = reduce(DataFrame.unionByName, [
        records.select(F.col(id_col).alias("id"), F.lit(i).alias("kind"), k.cast("string").alias("key"))
        .where(F.col("key").isNotNull()) for i, k in enumerate(keys)]).distinct()
    # Key values held by one record link nothing.
    shared = edges.groupBy("kind", "key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    edges = edges.join(shared, ["kind", "key"]).checkpoint()
    labels = edges.select("id").distinct().withColumn("label", F.col("id")).checkpoint()
    while True:
        per_key = (edges.join(labels, "id").groupBy("kind", "key")
                   .agg(F.min("label").alias("key_label")))
        per_id = (edges.join(per_key, ["kind", "key"]).groupBy("id")
                  .agg(F.min("key_label").alias("label")))
        jump = per_id.alias("a").join(per_id.alias("b"), F.col("a.label") == F.col("b.id"), "left")
        fresh = jump.select(F.col("a.id").alias("id"),
                            F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label")))
                            .alias("label")).checkpoint()
        moved = (fresh.alias("f").join(labels.alias("l"), "id")
                 .where(F.col("f.label") != F.col("l.label")).limit(1).count())
        labels = fresh
        if moved == 0:
            return labels.withColumnRenamed("label", "component")
