"""What customers buy together, from the sales export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from landfall.functions.text import collapse_lower
from landfall.operators.pairs import shared_pairs
from landfall.plans.sales import VALID_SALES_SQL, valid_sales


def products_bought_together(spark: SparkSession, data_dir: str, least: int = 3) -> DataFrame:
    """Pairs of products that at least ``least`` customers both buy, for cross-selling.

    ``confidence_ab`` is the share of the buyers of ``product_a`` who also buy ``product_b``; ``lift`` compares
    the common customers with those expected if the two were bought independently.
    """
    bought = (valid_sales(spark, data_dir).where("customer_id <> ''")
              .select("customer_id", collapse_lower("product").alias("product")).distinct())
    buyers = bought.groupBy("product").agg(F.count("*").alias("buyers"))
    customers = bought.agg(F.countDistinct("customer_id").alias("all_customers"))
    pairs = shared_pairs(bought, "customer_id", "product", least)
    counted = (pairs.join(buyers.toDF("first", "buyers_a"), "first").join(buyers.toDF("second", "buyers_b"), "second")
               # A single row.
               .crossJoin(F.broadcast(customers)))
    both = F.col("owners")
    return counted.select(
        F.col("first").alias("product_a"), F.col("second").alias("product_b"), both.alias("customers"),
        (both / F.col("buyers_a")).alias("confidence_ab"), (both / F.col("buyers_b")).alias("confidence_ba"),
        (both.cast("double") * F.col("all_customers") / (F.col("buyers_a").cast("double") * F.col("buyers_b"))).alias("lift"))


PRODUCT_PAIRS_SQL = f"""
WITH bought AS (
    SELECT DISTINCT customer_id,
           lower(regexp_replace(regexp_replace(product, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS product
    FROM ({VALID_SALES_SQL}) WHERE customer_id <> ''),
buyers AS (SELECT product, count(*) AS n FROM bought GROUP BY 1),
pairs AS (
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS customers
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product < b.product
    GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT product_a, product_b, customers, customers / a.n AS confidence_ab, customers / b.n AS confidence_ba,
       customers * (SELECT count(DISTINCT customer_id) FROM bought) / (a.n * b.n) AS lift
FROM pairs JOIN buyers a ON product_a = a.product JOIN buyers b ON product_b = b.product
"""
