"""Mixing sources to target weights by budgets handed down a tree.

The tree's levels are columns of the documents, such as domain, language and
source.  The whole budget of tokens starts at the root and is handed down level
by level: a node shares its budget among its children by weight, no child gets
more than its documents can give in ``epochs`` passes, and what a short child
cannot use goes to its siblings.  A node's limit is the sum of those of its children
that have a weight, so a shortage reaches the siblings of an ancestor only when its whole branch is
exhausted.

A leaf reads its documents in epochs, each in its own seeded order, and stops
once its budget is met; the document that crosses it is the last.  To find that
place without sorting a leaf, tokens are summed by ranges of the order, and
documents are put in order only within their range.

All steps are DataFrame operations.  A null level is a branch of its own.  Null
and blank texts have no tokens; a leaf without tokens gives nothing.  Rows with
equal keys are documents of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from landfall.llm.tables import stored

#: Ranges of a leaf's order whose tokens are summed, as a power of two.
RANGE_BITS = 12


def count_tokens(text: Column) -> Column:
    """Words between white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _branch(levels: list[str]) -> Column:
    """A node's path as text; JSON tells a null level from any value."""
    return F.to_json(F.struct(*levels)) if levels else F.lit("{}")


def share_budgets(leaves: DataFrame, levels: list[str], weight: dict[str, str], total: float,
                  epochs: int) -> DataFrame:
    """``branch`` and ``budget`` of every leaf, from ``leaves`` with one or more rows of ``tokens`` each.

    A level's weight is an SQL expression over the levels down to it and the branch's ``tokens``;
    without one, siblings weigh the same.  Nodes whose weight isn't positive get nothing.
    """
    # From the leaves upwards, as a child without weight adds nothing to its parent's limit.
    below, tree = leaves.withColumn("most", (F.col("tokens") * epochs).cast("double")), []
    for depth in range(len(levels), 0, -1):
        path = levels[:depth]
        below = below.groupBy(*path).agg(F.sum("tokens").alias("tokens"), F.sum("most").alias("most")).withColumn(
            "weight", F.expr(weight.get(path[-1], "1")).cast("double"))
        tree.append(below.select(_branch(path[:-1]).alias("parent"), _branch(path).alias("branch"), "most", "weight")
                    .where("weight > 0 AND most > 0"))
        below = below.withColumn("most", F.when(F.col("weight") > 0, F.col("most")).otherwise(0.0))

    budgets = leaves.agg((F.sum("tokens") * total).alias("budget")).select(F.lit("{}").alias("parent"), "budget")
    for nodes in reversed(tree):
        siblings = Window.partitionBy("parent")
        # In the order in which a growing budget exhausts them.
        earlier = siblings.orderBy(F.col("most") / F.col("weight"), "branch").rowsBetween(
            Window.unboundedPreceding, -1)
        before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0.0))
        fair = (F.col("budget") - F.col("spent")) / F.col("weights_left")
        short = F.col("most") <= fair * F.col("weight")
        # The first child that isn't short sets the rate for all after it.
        rate = F.min(F.when(~short, F.struct("spent", fair.alias("rate")))).over(siblings).getField("rate")
        budgets = (nodes.join(budgets, "parent")
                   .withColumn("spent", before("most"))
                   .withColumn("weights_left", F.sum("weight").over(siblings) - before("weight"))
                   .select(F.col("branch").alias("parent"),
                           F.when(short, F.col("most")).otherwise(rate * F.col("weight")).alias("budget")))
    return budgets.withColumnRenamed("parent", "branch")


def mix(docs: DataFrame, levels: list[str], weight: dict[str, str] | None = None, total: float = 1.0,
        epochs: int = 4, seed: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents of a mixture, once for every epoch that takes them.

    ``total`` is the budget as a share of all tokens.  Returns ``key``, ``levels``, ``tokens``,
    ``epoch`` (from 0) and ``place`` (a number that orders the leaf's epoch).
    """
    rows = stored(docs.select(key, *levels, count_tokens(F.col(text)).alias("tokens")))
    leaves = rows.groupBy(*levels).agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    plans = (leaves.withColumn("branch", _branch(levels)).join(share_budgets(leaves, levels, weight or {}, total, epochs), "branch")
             .withColumn("whole", F.floor(F.col("budget") / F.col("tokens") + 1e-9))
             .select("branch", "whole", (F.col("budget") - F.col("whole") * F.col("tokens")).alias("rest")))

    rows = rows.withColumn("branch", _branch(levels)).withColumn("last_place", F.xxhash64(F.lit(seed), key)).withColumn(
        "range", F.shiftright("last_place", 64 - RANGE_BITS))
    earlier = Window.partitionBy("branch").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    spans = (rows.groupBy("branch", "range").agg(F.sum("tokens").alias("n")).join(plans, "branch")
             .select("branch", "range", "whole",
                     (F.col("rest") - F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("wanted"))
             .where("whole > 0 OR wanted > 0.5"))
    within = Window.partitionBy("branch", "range").orderBy("last_place", key).rowsBetween(Window.unboundedPreceding, -1)
    taken = rows.join(spans, ["branch", "range"]).withColumn(
        "passes", F.col("whole") + (F.coalesce(F.sum("tokens").over(within), F.lit(0)) + 0.5 < F.col("wanted")).cast("int"))
    return (taken.where("passes > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.col("passes") - 1)))
            .select(key, *levels, "tokens", "epoch", F.when(F.col("epoch") == F.col("whole"), F.col("last_place"))
                    .otherwise(F.xxhash64(F.lit(seed), "epoch", key)).alias("place")))


def by_domain(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``domain``: ``table`` for texts of cells between bars, else ``prose``."""
    return docs.withColumn("domain", F.when(F.col("text").contains(" | "), "table").otherwise("prose"))


#: Tables are a tenth of a mixture; languages weigh as the root of their size; sources weigh the same.
LEVELS = ["domain", "lang", "source"]
WEIGHTS = {"domain": "CASE domain WHEN 'table' THEN 0.1 ELSE 0.9 END", "lang": "sqrt(tokens)"}
