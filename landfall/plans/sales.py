"""The sales CSV export: reading it as text, typing it, and revenue reports.

The export's eight columns are all text.  :func:`typed_sales` validates and
types them (exact decimals for money); the reports build on its valid lines.
Money is summed as ``decimal(38,2)``, so totals are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from landfall.functions.text import collapse_lower, trim_lower, trim_ws
from landfall.operators.layout import preview
from landfall.operators.quality import first_failure
from landfall.operators.ranking import dense_rank_desc
from landfall.schemas import SALES_TEXT
from landfall.session import work_dir
from landfall.sources.files import read_csv

TEXT_COLUMNS = SALES_TEXT.fieldNames()
TYPED_COLUMNS = ["sale_date", "product", "category", "quantity", "unit_price", "total_sales",
                 "customer_id", "region"]
REGIONS = ["north", "south", "east", "west"]
MONEY = "decimal(38,2)"


def sales_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export's lines as text columns (the ledger table in ``data_dir``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/sales_ledger.parquet").select(*TEXT_COLUMNS)


# ---------------------------------------------------------------- reading the CSV file

def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every line of a sales CSV file, columns named from its header, all text."""
    return read_csv(spark, path)


def preview_sales_csv(spark: SparkSession, path: str, n: int = 20) -> DataFrame:
    """Up to ``n`` lines of a sales CSV file, in no set order."""
    return preview(read_sales_csv(spark, path), n)


# ---------------------------------------------------------------- typing

_MONEY_TEXT = r"^[0-9]+(\.[0-9]{1,2})?$"


def checked_sales(text: DataFrame) -> DataFrame:
    """Text lines with typed columns and ``failed``: the first failing column, or null."""
    t = {c: trim_ws(c) for c in TEXT_COLUMNS}
    sale_date = F.when(t["date"].rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                       F.try_to_date(t["date"], "yyyy-MM-dd"))
    quantity = F.when(t["quantity"].rlike(r"^[0-9]+$"), t["quantity"].try_cast("int"))
    unit_price = F.when(t["unit_price"].rlike(_MONEY_TEXT), t["unit_price"].try_cast("decimal(12,2)"))
    total = F.when(t["total_sales"].rlike(_MONEY_TEXT), t["total_sales"].try_cast("decimal(14,2)"))
    typed = text.select(
        *[F.col(c).alias("raw_" + c) for c in TEXT_COLUMNS],
        sale_date.alias("sale_date"), t["product"].alias("product"),
        trim_lower("category").alias("category"), quantity.alias("quantity"),
        unit_price.alias("unit_price"), total.alias("total_sales"),
        t["customer_id"].alias("customer_id"), trim_lower("region").alias("region"))
    failed = first_failure([
        ("date", F.col("sale_date").isNull()),
        ("product", F.coalesce(F.col("product"), F.lit("")) == ""),
        ("quantity", F.coalesce(F.col("quantity") < 1, F.lit(True))),
        ("unit_price", F.col("unit_price").isNull()),
        ("total_sales", F.col("total_sales").isNull())])
    return typed.withColumn("failed", failed)


def typed_sales(text: DataFrame) -> DataFrame:
    """Valid lines only, typed."""
    return checked_sales(text).where(F.col("failed").isNull()).select(*TYPED_COLUMNS)


def valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_sales(sales_text(spark, data_dir))


def sales_typed_quarantine(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land valid lines typed and quarantine the rest with the failing column.

    One pass over the export checks every line and writes both outcomes as
    partitions of one dataset (``outcome=typed`` with the typed columns,
    ``outcome=quarantine`` with the raw text and the failing column); the
    typed lines are returned, read back.
    """
    root = root or work_dir(spark, "sales_typed_quarantine")
    checked = checked_sales(sales_text(spark, data_dir))
    bad = F.col("failed").isNotNull()
    # Typed lines keep typed columns only; quarantined lines keep their raw text.
    landed = checked.select(
        F.when(bad, "quarantine").otherwise("typed").alias("outcome"),
        *[F.when(~bad, F.col(c)).alias(c) for c in TYPED_COLUMNS],
        *[F.when(bad, F.col("raw_" + c)).alias("raw_" + c) for c in TEXT_COLUMNS], "failed")
    landed.write.mode("overwrite").partitionBy("outcome").parquet(f"{root}/sales")
    back = spark.read.schema(landed.schema).parquet(f"{root}/sales")
    return back.where(F.col("outcome") == "typed").select(*TYPED_COLUMNS)


def sales_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The quarantined lines of a :func:`sales_typed_quarantine` run: raw text and failing column."""
    landed = spark.read.parquet(f"{root}/sales")
    return landed.where(F.col("outcome") == "quarantine").select(
        *[F.col("raw_" + c).alias(c) for c in TEXT_COLUMNS], "failed")


def sales_quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined lines of the export per first failing column, to watch export quality."""
    checked = checked_sales(sales_text(spark, data_dir))
    return checked.where(F.col("failed").isNotNull()).groupBy("failed").agg(F.count("*").alias("lines"))


# ---------------------------------------------------------------- reports

def revenue(c: str = "total_sales") -> Column:
    return F.sum(c).cast(MONEY)


def sales_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines whose total differs from quantity times unit price (exact decimals)."""
    s = valid_sales(spark, data_dir)
    expected = (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).cast("decimal(24,2)")
    return (s.withColumn("expected_total", expected)
            .where(F.col("total_sales") != F.col("expected_total"))
            .select("sale_date", "product", "customer_id", "quantity", "unit_price", "total_sales",
                    "expected_total",
                    (F.col("total_sales") - F.col("expected_total")).cast("decimal(24,2)").alias("difference")))


def sales_daily_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units and revenue per sale day and region."""
    return (valid_sales(spark, data_dir).groupBy("sale_date", "region")
            .agg(F.count("*").alias("lines"), F.sum("quantity").cast("long").alias("units"),
                 revenue().alias("revenue")))


def sales_region_category_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by region and category with all subtotals, told apart by ``grouping_level``."""
    return (valid_sales(spark, data_dir).cube("region", "category")
            .agg(F.grouping_id().cast("int").alias("grouping_level"), F.count("*").alias("lines"),
                 revenue().alias("revenue")))


def sales_top_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` products with most revenue (names normalised), ranked."""
    per_product = (valid_sales(spark, data_dir).groupBy(collapse_lower("product").alias("product"))
                   .agg(revenue().alias("revenue"), F.sum("quantity").cast("long").alias("units")))
    top = per_product.orderBy(F.desc("revenue"), "product").limit(n)
    # At most n rows remain, so one partition suffices for the ranks.
    w = Window.orderBy(F.desc("revenue"), "product")
    return top.withColumn("rank", F.row_number().over(w)).select("rank", "product", "revenue", "units")


def sales_customer_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and day: that day's revenue and the running revenue to date."""
    per_day = (valid_sales(spark, data_dir).where(F.col("customer_id").isNotNull())
               .groupBy("customer_id", "sale_date").agg(revenue().alias("day_revenue")))
    w = Window.partitionBy("customer_id").orderBy("sale_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("running_revenue", F.sum("day_revenue").over(w).cast(MONEY))


def sales_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw line with the number of times it occurs."""
    return sales_text(spark, data_dir).groupBy(*TEXT_COLUMNS).agg(F.count("*").alias("copies"))


def sales_region_category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category, one column per compass region."""
    s = valid_sales(spark, data_dir).where(F.col("region").isin(REGIONS))
    return s.groupBy("category").pivot("region", REGIONS).agg(revenue())


def sales_moving_average_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue over every calendar day in range, with its trailing 7-day mean."""
    per_day = valid_sales(spark, data_dir).groupBy("sale_date").agg(revenue().alias("revenue"))
    span = per_day.agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("sale_date"))
    filled = days.join(per_day, "sale_date", "left").select(
        "sale_date", F.coalesce("revenue", F.lit(0).cast(MONEY)).alias("revenue"))
    # One row per calendar day: a single small partition is enough for the frame.
    w = Window.orderBy("sale_date").rowsBetween(-6, 0)
    return filled.withColumn("avg_7d", F.avg(F.col("revenue").cast("double")).over(w))


def sales_customer_rank_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers ranked by revenue within each region (dense ranks).

    The ranking spreads each region over several ordered partitions
    (:func:`landfall.operators.ranking.dense_rank_desc`), so a region with
    most of the customers is not ranked in one task.
    """
    per_customer = (valid_sales(spark, data_dir)
                    .where(F.col("region").isNotNull() & F.col("customer_id").isNotNull())
                    .groupBy("region", "customer_id").agg(revenue().alias("revenue")))
    return dense_rank_desc(per_customer, "region", "revenue").select("region", "customer_id", "revenue", "rank")


def catalogue_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised product name -> category of the document with the smallest ``_id``."""
    from landfall.plans.collections import products
    p = products(spark, data_dir).select(collapse_lower("name").alias("name_key"), "_id",
                                         trim_lower("category", empty_as_null=False).alias("category"))
    return (p.where(F.col("name_key").isNotNull()).groupBy("name_key")
            .agg(F.min_by("category", "_id").alias("category")))


def sales_by_catalog_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and revenue per catalogue category, matching sold names to product names."""
    s = valid_sales(spark, data_dir).drop("category").withColumn("name_key", collapse_lower("product"))
    j = s.join(catalogue_categories(spark, data_dir), "name_key")
    return j.groupBy("category").agg(F.count("*").alias("lines"), revenue().alias("revenue"))


def sales_unmatched_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold product names (normalised) that match no catalogue product."""
    s = valid_sales(spark, data_dir).withColumn("name_key", collapse_lower("product"))
    unmatched = s.join(catalogue_categories(spark, data_dir), "name_key", "left_anti")
    return (unmatched.groupBy(F.col("name_key").alias("product"))
            .agg(F.count("*").alias("lines"), revenue().alias("revenue")))


# ---------------------------------------------------------------- results as SQL (DuckDB)
# Results over the ``sales_ledger`` and ``products`` tables in plain SQL;
# tests compare the Spark jobs with them.  VALID_SALES_SQL is the typed,
# valid lines every report starts from.

_TRIM = r"regexp_replace({0}, '^\s+|\s+$', '', 'g')"

VALID_SALES_SQL = f"""
SELECT CAST(try_strptime(d, '%Y-%m-%d') AS DATE) AS sale_date, p AS product, category,
       TRY_CAST(q AS INTEGER) AS quantity, TRY_CAST(up AS DECIMAL(12,2)) AS unit_price,
       TRY_CAST(ts AS DECIMAL(14,2)) AS total_sales, customer_id, region
FROM (SELECT {_TRIM.format('"date"')} AS d, {_TRIM.format('product')} AS p,
             NULLIF(lower({_TRIM.format('category')}), '') AS category,
             {_TRIM.format('quantity')} AS q, {_TRIM.format('unit_price')} AS up,
             {_TRIM.format('total_sales')} AS ts, {_TRIM.format('customer_id')} AS customer_id,
             NULLIF(lower({_TRIM.format('region')}), '') AS region
      FROM sales_ledger)
WHERE regexp_full_match(d, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(d, '%Y-%m-%d') IS NOT NULL
  AND coalesce(p, '') <> ''
  AND regexp_full_match(q, '[0-9]+') AND TRY_CAST(q AS INTEGER) >= 1
  AND regexp_full_match(up, '[0-9]+(\\.[0-9]{{1,2}})?') AND regexp_full_match(ts, '[0-9]+(\\.[0-9]{{1,2}})?')
"""

_V = f"({VALID_SALES_SQL})"

SALES_TEXT_SQL = """
SELECT NULLIF("date", '') AS "date", NULLIF(product, '') AS product, NULLIF(category, '') AS category,
       NULLIF(quantity, '') AS quantity, NULLIF(unit_price, '') AS unit_price,
       NULLIF(total_sales, '') AS total_sales, NULLIF(customer_id, '') AS customer_id,
       NULLIF(region, '') AS region
FROM sales_ledger
"""
_NAME = f"lower(regexp_replace({_TRIM.format('{0}')}, '\\s+', ' ', 'g'))"

QUARANTINE_REASONS_SQL = f"""
SELECT failed, count(*) AS lines FROM (
  SELECT CASE
    WHEN NOT coalesce(regexp_full_match(d, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'), false)
         OR try_strptime(d, '%Y-%m-%d') IS NULL THEN 'date'
    WHEN coalesce(p, '') = '' THEN 'product'
    WHEN NOT coalesce(regexp_full_match(q, '[0-9]+'), false) OR coalesce(TRY_CAST(q AS INTEGER), 0) < 1
      THEN 'quantity'
    WHEN NOT coalesce(regexp_full_match(up, '[0-9]+(\\.[0-9]{{1,2}})?'), false) THEN 'unit_price'
    WHEN NOT coalesce(regexp_full_match(ts, '[0-9]+(\\.[0-9]{{1,2}})?'), false) THEN 'total_sales'
  END AS failed
  FROM (SELECT {_TRIM.format('"date"')} AS d, {_TRIM.format('product')} AS p,
               {_TRIM.format('quantity')} AS q, {_TRIM.format('unit_price')} AS up,
               {_TRIM.format('total_sales')} AS ts FROM sales_ledger))
WHERE failed IS NOT NULL GROUP BY failed
"""

TOTAL_MISMATCH_SQL = f"""
SELECT sale_date, product, customer_id, quantity, unit_price, total_sales,
       CAST(quantity * unit_price AS DECIMAL(24,2)) AS expected_total,
       CAST(total_sales - quantity * unit_price AS DECIMAL(24,2)) AS difference
FROM {_V} WHERE total_sales <> quantity * unit_price
"""

DAILY_REGION_TOTALS_SQL = f"""
SELECT sale_date, region, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(total_sales) AS DECIMAL(38,2)) AS revenue
FROM {_V} GROUP BY sale_date, region
"""

REGION_CATEGORY_CUBE_SQL = f"""
SELECT region, category, CAST(grouping(region, category) AS INTEGER) AS grouping_level,
       count(*) AS lines, CAST(sum(total_sales) AS DECIMAL(38,2)) AS revenue
FROM {_V} GROUP BY CUBE (region, category)
"""

TOP_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product) AS INTEGER) AS rank, product,
       revenue, units
FROM (SELECT {_NAME.format('product')} AS product, CAST(sum(total_sales) AS DECIMAL(38,2)) AS revenue,
             CAST(sum(quantity) AS BIGINT) AS units
      FROM {_V} GROUP BY 1)
ORDER BY revenue DESC, product LIMIT 10
"""

CUSTOMER_RUNNING_TOTAL_SQL = f"""
SELECT customer_id, sale_date, day_revenue,
       CAST(sum(day_revenue) OVER (PARTITION BY customer_id ORDER BY sale_date) AS DECIMAL(38,2))
         AS running_revenue
FROM (SELECT customer_id, sale_date, CAST(sum(total_sales) AS DECIMAL(38,2)) AS day_revenue
      FROM {_V} WHERE customer_id IS NOT NULL GROUP BY 1, 2)
"""

DISTINCT_LINES_SQL = """
SELECT "date", product, category, quantity, unit_price, total_sales, customer_id, region,
       count(*) AS copies
FROM sales_ledger GROUP BY ALL
"""

REGION_CATEGORY_PIVOT_SQL = f"""
SELECT category,
       CAST(sum(total_sales) FILTER (WHERE region = 'north') AS DECIMAL(38,2)) AS north,
       CAST(sum(total_sales) FILTER (WHERE region = 'south') AS DECIMAL(38,2)) AS south,
       CAST(sum(total_sales) FILTER (WHERE region = 'east') AS DECIMAL(38,2)) AS east,
       CAST(sum(total_sales) FILTER (WHERE region = 'west') AS DECIMAL(38,2)) AS west
FROM {_V} WHERE region IN ('north', 'south', 'east', 'west') GROUP BY category
"""

MOVING_AVERAGE_7D_SQL = f"""
WITH per_day AS (SELECT sale_date, sum(total_sales) AS revenue FROM {_V} GROUP BY 1),
     days AS (SELECT CAST(d AS DATE) AS sale_date
              FROM (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM per_day),
                   generate_series(lo, hi, INTERVAL 1 DAY) AS g(d))
SELECT days.sale_date, CAST(coalesce(revenue, 0) AS DECIMAL(38,2)) AS revenue,
       avg(CAST(coalesce(revenue, 0) AS DOUBLE)) OVER (ORDER BY days.sale_date
         ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM days LEFT JOIN per_day USING (sale_date)
"""

CUSTOMER_RANK_IN_REGION_SQL = f"""
SELECT region, customer_id, revenue,
       CAST(dense_rank() OVER (PARTITION BY region ORDER BY revenue DESC) AS INTEGER) AS rank
FROM (SELECT region, customer_id, CAST(sum(total_sales) AS DECIMAL(38,2)) AS revenue
      FROM {_V} WHERE region IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2)
"""

_CATALOGUE = f"""
(SELECT name_key, arg_min(category, _id) AS category
 FROM (SELECT {_NAME.format('name')} AS name_key, _id, lower({_TRIM.format('category')}) AS category
       FROM products WHERE name IS NOT NULL)
 GROUP BY name_key)
"""

SALES_BY_CATALOG_CATEGORY_SQL = f"""
SELECT c.category, count(*) AS lines, CAST(sum(s.total_sales) AS DECIMAL(38,2)) AS revenue
FROM (SELECT *, {_NAME.format('product')} AS name_key FROM {_V}) s JOIN {_CATALOGUE} c USING (name_key)
GROUP BY c.category
"""

UNMATCHED_PRODUCTS_SQL = f"""
SELECT s.name_key AS product, count(*) AS lines, CAST(sum(s.total_sales) AS DECIMAL(38,2)) AS revenue
FROM (SELECT *, {_NAME.format('product')} AS name_key FROM {_V}) s
WHERE s.name_key NOT IN (SELECT name_key FROM {_CATALOGUE} c)
GROUP BY 1
"""
