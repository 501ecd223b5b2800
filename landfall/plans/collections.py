"""Document collections ``installations`` and ``products``: flattening, profiling and merging.

Merging tags each collection with its name, unions them by column name
(absent columns and nested fields become null) and lands the result as a
dated snapshot.  The snapshot's file count is a parameter; the layout step
shuffles rather than narrowing in place, so reading and tagging stay
parallel even when one file is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from landfall.functions.encode import json_write_options
from landfall.functions.text import trim_lower, trim_ws
from landfall.operators.collections import schema_report, tag_source, union_by_name
from landfall.operators.layout import compact
from landfall.session import work_dir
from landfall.sinks.snapshots import write_json_snapshot, write_parquet_snapshot
from landfall.sources.collections import CollectionSource, read_collection


def collection_sources(data_dir: str) -> dict[str, CollectionSource]:
    """The two collections exported as Parquet in ``data_dir``, in merge order."""
    base = data_dir.rstrip("/")
    return {name: CollectionSource(name, path=f"{base}/{name}.parquet", format="parquet")
            for name in ("installations", "products")}


def installations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_collection(spark, collection_sources(data_dir)["installations"])


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_collection(spark, collection_sources(data_dir)["products"])


# ---------------------------------------------------------------- merge

def merged(spark: SparkSession, sources: dict[str, CollectionSource]) -> tuple[DataFrame, dict]:
    """Tag every collection with its name and union them by column name."""
    tagged = {name: tag_source(read_collection(spark, src), name) for name, src in sources.items()}
    return union_by_name(*tagged.values()), tagged


def merge_collections(spark: SparkSession, sources: dict[str, CollectionSource], root: str, day: str,
                      files: int | None = 1, format: str = "json",
                      partition_by: tuple[str, ...] = ()) -> tuple[str, DataFrame]:
    """Land the merged collections as ``root/combined_df/<day>.<format>``; replace that day only.

    ``files`` fixes the number of part files (``None`` leaves Spark's own
    layout).  Returns the path and the merged (unwritten) DataFrame.
    """
    df, _ = merged(spark, sources)
    out = compact(df, files) if files else df
    write = write_json_snapshot if format == "json" else write_parquet_snapshot
    return write(out, root, "combined_df", day, partition_by), df


def tag_collection_source(spark: SparkSession, data_dir: str, name: str = "products") -> DataFrame:
    """Products with ``source`` set to the collection name, in place."""
    return tag_source(products(spark, data_dir), name)


def union_collections_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged installations and products unioned by column name, every row kept."""
    return merged(spark, collection_sources(data_dir))[0]


def merged_collection_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per merged column: its type and which collections have it."""
    df, tagged = merged(spark, collection_sources(data_dir))
    rows = schema_report(df, tagged)
    return spark.createDataFrame(
        rows, "column_name string, data_type string, in_installations boolean, in_products boolean")


def merged_collection_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collection and merged column: documents, documents with a value, and that share.

    One aggregate pass over the merged collections counts non-null values of
    every column per source; the counts are then unpivoted to one row per
    (source, column), to watch fields appear, vanish or thin out.
    """
    df, _ = merged(spark, collection_sources(data_dir))
    cols = [c for c in df.columns if c != "source"]
    counts = df.groupBy("source").agg(F.count("*").alias("documents"),
                                      *[F.count(F.col(c)).alias(f"n_{i}") for i, c in enumerate(cols)])
    long = counts.unpivot(["source", "documents"], [f"n_{i}" for i in range(len(cols))], "_col", "filled")
    names = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(f"n_{i}"), F.lit(c))])
    return long.select("source", names[F.col("_col")].alias("column_name"), "documents", "filled",
                       (F.col("filled") / F.col("documents")).alias("fill_rate"))


def merge_collections_snapshot(spark: SparkSession, data_dir: str, root: str | None = None,
                               day: str = "20260315") -> DataFrame:
    """Land both collections merged as one dated JSON Lines file; return it read back."""
    root = root or work_dir(spark, "merge_collections_snapshot")
    path, df = merge_collections(spark, collection_sources(data_dir), root, day, files=1)
    return spark.read.schema(df.schema).options(**json_write_options()).json(path)


def compact_snapshot_files(spark: SparkSession, data_dir: str, files: int = 1,
                           root: str | None = None, day: str = "20260315") -> DataFrame:
    """The merged snapshot written as exactly ``files`` JSON files; return it read back."""
    root = root or work_dir(spark, "compact_snapshot_files")
    path, df = merge_collections(spark, collection_sources(data_dir), root, day, files=files)
    back = spark.read.schema(df.schema).options(**json_write_options()).json(path)
    return back.select("_id", "name", "source", "sku", "capacity_kw", "price_usd")


def merge_collections_parquet_by_source(spark: SparkSession, data_dir: str, root: str | None = None,
                                        day: str = "20260315") -> DataFrame:
    """Land the merged collections as Parquet split by ``source``; return it read back."""
    root = root or work_dir(spark, "merge_collections_parquet_by_source")
    path, df = merge_collections(spark, collection_sources(data_dir), root, day, files=None,
                                 format="parquet", partition_by=("source",))
    # The merged schema (source included, as the partition column) keeps an empty snapshot readable.
    back = spark.read.schema(df.schema).parquet(path)
    return back.select("_id", "source", "name", "location", "specs", "price_usd", "capacity_kw")


# ---------------------------------------------------------------- installations

def installations_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installations with the nested location as plain city and country columns."""
    return installations(spark, data_dir).select(
        "_id", "name", "type", F.col("location.city").alias("city"),
        F.col("location.country").alias("country"), "status", "installed_at", "capacity_kw")


def installation_capacity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and capacity by (country, type), per country, and overall."""
    i = installations(spark, data_dir).select(
        trim_lower(F.col("location.country"), empty_as_null=False).alias("country"),
        trim_lower("type", empty_as_null=False).alias("type"), "capacity_kw")
    level = (F.when(F.grouping_id() == 0, "country_type").when(F.grouping_id() == 1, "country")
             .otherwise("all"))
    return (i.rollup("country", "type")
            .agg(F.count("*").alias("installations"),
                 F.coalesce(F.sum("capacity_kw"), F.lit(0)).cast("long").alias("capacity_kw"),
                 level.alias("level"))
            .select("level", "country", "type", "installations", "capacity_kw"))


STATUSES = ["active", "maintenance", "decommissioned"]


def installation_status_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised country: installations by status, with unknown statuses counted apart."""
    i = installations(spark, data_dir).select(
        trim_lower(F.col("location.country")).alias("country"), trim_lower("status").alias("status"))
    counts = [F.count_if(F.col("status") == s).alias(s) for s in STATUSES]
    unknown = F.count_if(F.col("status").isNull() | ~F.col("status").isin(STATUSES)).alias("unknown")
    return i.groupBy("country").agg(F.count("*").alias("installations"), *counts, unknown)


def installation_capacity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installations and capacity added per UTC calendar month, country and type, with running totals.

    Country and type are trimmed and lower-cased (null a group of its own);
    documents without an installation time are left out.  The running
    totals run over months within each (country, type), a table of one row
    per month.
    """
    from landfall.functions.days import utc_day
    i = installations(spark, data_dir).where(F.col("installed_at").isNotNull()).select(
        F.trunc(utc_day("installed_at"), "month").alias("month"),
        trim_lower(F.col("location.country"), empty_as_null=False).alias("country"),
        trim_lower("type", empty_as_null=False).alias("type"), "capacity_kw")
    per_month = (i.groupBy("month", "country", "type")
                 .agg(F.count("*").alias("installations"),
                      F.coalesce(F.sum("capacity_kw"), F.lit(0)).cast("long").alias("capacity_kw")))
    w = Window.partitionBy("country", "type").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (per_month.withColumn("cumulative_installations", F.sum("installations").over(w))
            .withColumn("cumulative_capacity_kw", F.sum("capacity_kw").over(w)))


def repeated_installation_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installation documents whose content (all but ``_id``) repeats another's.

    Documents are grouped on their content with a partially aggregated
    group-by (nulls equal); the members of groups of two or more are found
    with a null-safe join back on the content.
    """
    docs = installations(spark, data_dir)
    content = [c for c in docs.columns if c != "_id"]
    groups = (docs.groupBy(*content).agg(F.count("*").alias("_n"), F.min("_id").alias("group_id"))
              .where(F.col("_n") > 1).drop("_n"))
    cond = [docs[c].eqNullSafe(groups[c]) for c in content]
    return docs.join(groups, cond).select(docs["_id"], groups["group_id"])


def country_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised country: brokers, installations and installed capacity."""
    from landfall.plans.brokers import brokers
    b = (brokers(spark, data_dir).select(trim_lower("country").alias("country"))
         .where(F.col("country").isNotNull()).groupBy("country").agg(F.count("*").alias("brokers")))
    i = (installations(spark, data_dir)
         .select(trim_lower(F.col("location.country")).alias("country"), "capacity_kw")
         .where(F.col("country").isNotNull()).groupBy("country")
         .agg(F.count("*").alias("installations"),
              F.coalesce(F.sum("capacity_kw"), F.lit(0)).cast("long").alias("capacity_kw")))
    j = b.join(i, "country", "full_outer")
    return j.select("country", F.coalesce("brokers", F.lit(0)).alias("brokers"),
                    F.coalesce("installations", F.lit(0)).alias("installations"),
                    F.coalesce("capacity_kw", F.lit(0)).cast("long").alias("capacity_kw"))


# ---------------------------------------------------------------- products

def products_specs_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with the ragged specs as columns, plus numeric voltage and wattage."""
    def number(c: str, unit: str):
        digits = F.regexp_extract(trim_ws(F.col(f"specs.{c}")), f"^([0-9]+)[{unit}{unit.upper()}]$", 1)
        return F.when(digits != "", digits.try_cast("int"))
    return products(spark, data_dir).select(
        "_id", "sku", F.col("specs.voltage").alias("voltage"), F.col("specs.wattage").alias("wattage"),
        F.col("specs.warranty_years").alias("warranty_years"),
        number("voltage", "v").alias("voltage_v"), number("wattage", "w").alias("wattage_w"))


def products_repeated_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs (trimmed) held by two or more product documents, with their ids in order."""
    p = products(spark, data_dir).select(trim_ws("sku").alias("sku"), "_id").where(F.col("sku").isNotNull())
    return (p.groupBy("sku").agg(F.count("*").alias("documents"), F.array_sort(F.collect_list("_id"))
                                 .alias("ids"))
            .where(F.col("documents") > 1))


def product_price_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised category: documents, priced documents, price range and stock count."""
    p = products(spark, data_dir)
    return (p.groupBy(trim_lower("category", empty_as_null=False).alias("category"))
            .agg(F.count("*").alias("products"), F.count("price_usd").alias("priced"),
                 F.avg("price_usd").alias("avg_price"), F.min("price_usd").alias("min_price"),
                 F.max("price_usd").alias("max_price"),
                 F.count_if(F.col("in_stock")).alias("in_stock")))


# ---------------------------------------------------------------- results as SQL (DuckDB)
# Results over the ``installations``, ``products`` and ``brokers`` tables in
# plain SQL; tests compare the Spark jobs with them.

_TRIM = r"regexp_replace({0}, '^\s+|\s+$', '', 'g')"

TAGGED_PRODUCTS_SQL = "SELECT * REPLACE ('products' AS source) FROM products"

MERGED_COLLECTIONS_SQL = """
SELECT *, 'installations' AS source FROM installations
UNION ALL BY NAME
SELECT * REPLACE ('products' AS source) FROM products
"""

FILL_RATES_SQL = f"""
SELECT source, column_name, documents, filled, filled / documents AS fill_rate
FROM (UNPIVOT (SELECT source, count(*) AS documents, count(COLUMNS(* EXCLUDE (source)))
               FROM ({MERGED_COLLECTIONS_SQL}) GROUP BY source)
      ON COLUMNS(* EXCLUDE (source, documents)) INTO NAME column_name VALUE filled)
"""

COMPACTED_COLLECTIONS_SQL = f"""
SELECT _id, name, source, sku, capacity_kw, price_usd FROM ({MERGED_COLLECTIONS_SQL})
"""

COLLECTIONS_BY_SOURCE_SQL = f"""
SELECT _id, source, name, location, specs, price_usd, capacity_kw FROM ({MERGED_COLLECTIONS_SQL})
"""

FLAT_INSTALLATIONS_SQL = """
SELECT _id, name, type, location.city AS city, location.country AS country, status, installed_at,
       capacity_kw
FROM installations
"""

CAPACITY_ROLLUP_SQL = f"""
SELECT CASE grouping(country, type) WHEN 0 THEN 'country_type' WHEN 1 THEN 'country' ELSE 'all' END
         AS level,
       country, type, count(*) AS installations,
       CAST(coalesce(sum(capacity_kw), 0) AS BIGINT) AS capacity_kw
FROM (SELECT lower({_TRIM.format('location.country')}) AS country, lower({_TRIM.format('type')}) AS type,
             capacity_kw FROM installations)
GROUP BY ROLLUP (country, type)
"""

STATUS_BY_COUNTRY_SQL = f"""
SELECT country, count(*) AS installations,
       count(*) FILTER (WHERE status = 'active') AS active,
       count(*) FILTER (WHERE status = 'maintenance') AS maintenance,
       count(*) FILTER (WHERE status = 'decommissioned') AS decommissioned,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('active', 'maintenance', 'decommissioned'))
         AS unknown
FROM (SELECT NULLIF(lower({_TRIM.format('location.country')}), '') AS country,
             NULLIF(lower({_TRIM.format('status')}), '') AS status FROM installations)
GROUP BY country
"""

CAPACITY_BY_MONTH_SQL = f"""
SELECT month, country, type, installations, capacity_kw,
       CAST(sum(installations) OVER w AS BIGINT) AS cumulative_installations,
       CAST(sum(capacity_kw) OVER w AS BIGINT) AS cumulative_capacity_kw
FROM (SELECT CAST(date_trunc('month', timezone('UTC', installed_at)) AS DATE) AS month,
             lower({_TRIM.format('location.country')}) AS country, lower({_TRIM.format('type')}) AS type,
             count(*) AS installations, CAST(coalesce(sum(capacity_kw), 0) AS BIGINT) AS capacity_kw
      FROM installations WHERE installed_at IS NOT NULL GROUP BY 1, 2, 3)
WINDOW w AS (PARTITION BY country, type ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

REPEATED_INSTALLATIONS_SQL = """
WITH groups AS (
  SELECT name, type, location, status, installed_at, capacity_kw, min(_id) AS group_id
  FROM installations GROUP BY ALL HAVING count(*) > 1)
SELECT i._id, g.group_id
FROM installations i JOIN groups g
  ON i.name IS NOT DISTINCT FROM g.name AND i.type IS NOT DISTINCT FROM g.type
 AND i.location IS NOT DISTINCT FROM g.location AND i.status IS NOT DISTINCT FROM g.status
 AND i.installed_at IS NOT DISTINCT FROM g.installed_at
 AND i.capacity_kw IS NOT DISTINCT FROM g.capacity_kw
"""

COUNTRY_COVERAGE_SQL = f"""
WITH b AS (SELECT c AS country, count(*) AS n FROM
             (SELECT NULLIF(lower({_TRIM.format('country')}), '') AS c FROM brokers)
           WHERE c IS NOT NULL GROUP BY 1),
     i AS (SELECT c AS country, count(*) AS n, coalesce(sum(capacity_kw), 0) AS cap FROM
             (SELECT NULLIF(lower({_TRIM.format('location.country')}), '') AS c, capacity_kw
              FROM installations)
           WHERE c IS NOT NULL GROUP BY 1)
SELECT coalesce(b.country, i.country) AS country, coalesce(b.n, 0) AS brokers,
       coalesce(i.n, 0) AS installations, CAST(coalesce(i.cap, 0) AS BIGINT) AS capacity_kw
FROM b FULL JOIN i ON b.country = i.country
"""

FLAT_PRODUCT_SPECS_SQL = f"""
SELECT _id, sku, specs.voltage AS voltage, specs.wattage AS wattage,
       specs.warranty_years AS warranty_years,
       TRY_CAST(regexp_extract({_TRIM.format('specs.voltage')}, '^([0-9]+)[vV]$', 1) AS INTEGER)
         AS voltage_v,
       TRY_CAST(regexp_extract({_TRIM.format('specs.wattage')}, '^([0-9]+)[wW]$', 1) AS INTEGER)
         AS wattage_w
FROM products
"""

REPEATED_SKUS_SQL = f"""
SELECT sku, count(*) AS documents, list_sort(list(_id)) AS ids
FROM (SELECT {_TRIM.format('sku')} AS sku, _id FROM products WHERE sku IS NOT NULL)
GROUP BY sku HAVING count(*) > 1
"""

PRICE_BY_CATEGORY_SQL = f"""
SELECT lower({_TRIM.format('category')}) AS category, count(*) AS products,
       count(price_usd) AS priced, avg(price_usd) AS avg_price, min(price_usd) AS min_price,
       max(price_usd) AS max_price, count(*) FILTER (WHERE in_stock) AS in_stock
FROM products GROUP BY 1
"""
