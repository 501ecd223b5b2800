"""The relational ``brokers`` table: snapshots, validation, profiling and change data.

The table has ``id, name, email, phone, country, joined_at``.  Free text is
dirty (edge and doubled spaces, other case, local spellings), so grouping
keys are normalised with :mod:`landfall.functions.text` first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from landfall.functions.encode import encode_json, json_write_options
from landfall.functions.text import collapse_lower, trim_lower, trim_ws
from landfall.operators.changes import snapshot_changes, upsert, version_history, VersionedTable
from landfall.operators.components import link_components
from landfall.operators.quality import first_failure
from landfall.schemas import BROKERS
from landfall.session import work_dir
from landfall.sinks.erasure import SnapshotErasure
from landfall.sinks.snapshots import write_json_snapshot, write_parquet_snapshot
from landfall.sources.jdbc import RangeSplit, TableSource, read_table

COLUMNS = BROKERS.fieldNames()
#: The folder of the table's dated snapshots.
SNAPSHOTS = "mysql_data"


def brokers_source(data_dir: str) -> TableSource:
    """The brokers table exported as Parquet in ``data_dir``."""
    return TableSource("brokers", path=f"{data_dir.rstrip('/')}/brokers.parquet")


def brokers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, brokers_source(data_dir))


# ---------------------------------------------------------------- landing

def snapshot_table(spark: SparkSession, source: TableSource, root: str, day: str,
                   format: str = "json", split: RangeSplit | None = None,
                   dataset: str = SNAPSHOTS) -> str:
    """Land a whole table as a dated snapshot ``root/dataset/<day>.<format>``.

    Settings are validated before anything is read; ``split`` reads the table
    in parallel id ranges that together drop no row.  Rerunning a day
    replaces that day's snapshot only.
    """
    df = read_table(spark, source.validate(), split)
    if format == "json":
        return write_json_snapshot(df, root, dataset, day)
    if format == "parquet":
        return write_parquet_snapshot(df, root, dataset, day)
    raise ValueError(f"unknown format {format!r}")


def snapshot_brokers_json(spark: SparkSession, data_dir: str, root: str | None = None,
                          day: str = "20260315", splits: int = 8) -> DataFrame:
    """Land brokers as a dated JSON Lines snapshot; return it read back with the table's schema."""
    root = root or work_dir(spark, "snapshot_brokers_json")
    path = snapshot_table(spark, brokers_source(data_dir), root, day, "json", RangeSplit("id", splits))
    return spark.read.schema(BROKERS).options(**json_write_options()).json(path)


def snapshot_brokers_parquet(spark: SparkSession, data_dir: str, root: str | None = None,
                             day: str = "20260315", splits: int = 8) -> DataFrame:
    """Land brokers as a dated Parquet snapshot; return it read back."""
    root = root or work_dir(spark, "snapshot_brokers_parquet")
    path = snapshot_table(spark, brokers_source(data_dir), root, day, "parquet", RangeSplit("id", splits))
    return spark.read.parquet(path)


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """All landed JSON snapshots of the table, each row with ``dt``, the day of its snapshot."""
    days = SnapshotErasure(spark, root, SNAPSHOTS).days()
    if not days:
        return spark.createDataFrame([], BROKERS).select(F.lit("").alias("dt"), "*")
    landed = spark.read.schema(BROKERS).options(**json_write_options()).json(
        [f"{root.rstrip('/')}/{SNAPSHOTS}/{day}.json" for day in days])
    day = F.regexp_extract(F.col("_metadata.file_path"), r"/(\d{8})\.json/[^/]*$", 1)
    return landed.select(day.alias("dt"), *COLUMNS)


def erase_brokers(spark: SparkSession, root: str, requests: DataFrame) -> dict[str, int]:
    """Erase brokers who asked for it from every landed JSON snapshot; return the number of rows by day.

    ``requests`` names them by ``email``, compared without edge white space and case.
    """
    return SnapshotErasure(spark, root, SNAPSHOTS).erase(requests, "email", trim_lower)


def read_brokers_split_scan(spark: SparkSession, data_dir: str, splits: int = 8) -> DataFrame:
    """Every brokers row exactly once, read as ``splits`` parallel id ranges."""
    return read_table(spark, brokers_source(data_dir), RangeSplit("id", splits)).select(*COLUMNS)


def encode_rows_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each broker row as one JSON object string (nulls omitted), keyed by id."""
    return encode_json(brokers(spark, data_dir).select(*COLUMNS), key="id")


# ---------------------------------------------------------------- validation

# Exactly one '@', something before it, and a domain holding a dot with text on both sides.
EMAIL_PATTERN = r"(?U)^[^@\s]+@[^@\s]+\.[^@\s]+\z"


def broker_checks(df: DataFrame) -> DataFrame:
    """Add ``_email_ok``, ``_phone_bad`` and ``_name_bad`` rule outcomes (never null)."""
    digits = F.length(F.regexp_replace(F.col("phone"), r"[^0-9]", ""))
    phone_bad = F.col("phone").isNotNull() & (
        F.col("phone").rlike(r"[^0-9 +\-()]") | (digits < 7) | (digits > 15))
    return (df.withColumn("_email_ok", F.coalesce(F.col("email").rlike(EMAIL_PATTERN), F.lit(False)))
            .withColumn("_phone_bad", F.coalesce(phone_bad, F.lit(False)))
            .withColumn("_name_bad", F.coalesce(trim_ws("name"), F.lit("")) == ""))


def broker_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: the first failing check among 'email', 'phone' and 'name'."""
    checked = broker_checks(df)
    reason = first_failure([("email", ~F.col("_email_ok")), ("phone", F.col("_phone_bad")),
                            ("name", F.col("_name_bad"))])
    return checked.withColumn("reason", reason).drop("_email_ok", "_phone_bad", "_name_bad")


def brokers_quarantine_invalid(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land valid broker rows and quarantine the others with a reason; return the quarantine."""
    root = root or work_dir(spark, "brokers_quarantine_invalid")
    checked = broker_reason(brokers(spark, data_dir))
    outcome = F.when(F.col("reason").isNull(), "landed").otherwise("quarantine")
    landed = checked.withColumn("outcome", outcome)
    landed.write.mode("overwrite").partitionBy("outcome").parquet(f"{root}/brokers")
    back = spark.read.schema(landed.schema).parquet(f"{root}/brokers")
    return back.where(F.col("outcome") == "quarantine").select("id", "reason")


# ---------------------------------------------------------------- profiling

def brokers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brokers per country, after trimming and lower-casing the free text."""
    return (brokers(spark, data_dir).groupBy(trim_lower("country").alias("country"))
            .agg(F.count("*").alias("brokers")))


def broker_contact_quality_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised country: brokers, usable emails, phones given and usable phones.

    The email and phone rules are those of the broker validation.
    """
    checked = broker_checks(brokers(spark, data_dir))
    return (checked.groupBy(trim_lower("country").alias("country"))
            .agg(F.count("*").alias("brokers"), F.count_if(F.col("_email_ok")).alias("valid_email"),
                 F.count("phone").alias("with_phone"),
                 F.count_if(F.col("phone").isNotNull() & ~F.col("_phone_bad")).alias("valid_phone")))


def broker_country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw country spelling with its normalised form and broker count.

    Shows which spellings fold together under trimming and lower-casing
    and which remain apart (other languages), as the input for a curated
    mapping of country names.
    """
    b = brokers(spark, data_dir)
    return (b.groupBy(F.col("country").alias("spelling"))
            .agg(F.count("*").alias("brokers"))
            .select(trim_lower("spelling").alias("country"), "spelling", "brokers"))


def brokers_email_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brokers per email domain (text after the last '@', trimmed, lower-cased)."""
    e = F.col("email")
    domain = F.when(e.contains("@"), trim_lower(F.substring_index(e, "@", -1)))
    return brokers(spark, data_dir).groupBy(domain.alias("domain")).agg(F.count("*").alias("brokers"))


def brokers_joined_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """New brokers per calendar month of joining, with a running total."""
    per_month = (brokers(spark, data_dir).where(F.col("joined_at").isNotNull())
                 .groupBy(F.trunc(F.to_date("joined_at"), "month").alias("month"))
                 .agg(F.count("*").alias("joined")))
    # One row per month: a single small partition is enough for the running sum.
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return per_month.withColumn("cumulative", F.sum("joined").over(w))


def broker_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brokers probably the same person, linked through equal names or phones, transitively."""
    b = brokers(spark, data_dir)
    name = collapse_lower("name")
    phone_digits = F.regexp_replace(F.col("phone"), r"[^0-9]", "")
    phone = F.when(F.length(phone_digits) >= 7, phone_digits)
    return (link_components(b, "id", [name, phone])
            .select("id", F.col("component").alias("cluster_id")))


def merge_duplicate_brokers(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One record per person, merged from all their registrations.

    Each of name, email, phone and country comes from the latest registration that has a usable one.
    ``root/person_ids`` holds the ``person_id`` (the smallest id) of every broker ``id``.
    """
    root = root or work_dir(spark, "merge_duplicate_brokers")
    ids = f"{root.rstrip('/')}/person_ids"
    (brokers(spark, data_dir).select("id").join(broker_duplicate_clusters(spark, data_dir), "id", "left")
     .select("id", F.coalesce("cluster_id", "id").alias("person_id")).write.mode("overwrite").parquet(ids))

    checked = broker_checks(brokers(spark, data_dir)).join(spark.read.parquet(ids), "id")
    filled = lambda c: F.coalesce(trim_ws(c), F.lit("")) != ""
    usable = {"name": filled("name"), "email": F.col("_email_ok"),
              "phone": F.col("phone").isNotNull() & ~F.col("_phone_bad"), "country": filled("country")}
    # Nulls are the smallest in a struct, so a registration without a date counts as the oldest.
    latest = F.struct("joined_at", "id")
    return checked.groupBy("person_id").agg(
        F.count("*").alias("brokers"),
        *[F.max_by(c, F.when(ok, latest)).alias(c) for c, ok in usable.items()],
        F.min("joined_at").alias("joined_at"))


# ---------------------------------------------------------------- change data

def broker_snapshot_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Inserted, deleted and updated brokers between two snapshots."""
    return snapshot_changes(old.select(*COLUMNS), new.select(*COLUMNS), "id")


def brokers_history_versions(old: DataFrame, new: DataFrame, old_from: dt.date,
                             new_from: dt.date) -> DataFrame:
    """Full version history of brokers across two snapshots."""
    return version_history(old.select(*COLUMNS), new.select(*COLUMNS), old_from, new_from, "id")


def brokers_upsert_merge(table: VersionedTable, updates: DataFrame) -> DataFrame:
    """Merge a snapshot into the stored brokers table by id and return the new table.

    Matched ids take all the new values, new ids are inserted, nothing is
    deleted.  A repeated merge of the same snapshot changes nothing.
    """
    merged = upsert(table.read(), updates.select(*COLUMNS), "id")
    version = table.write(merged)
    return table.read(version)


# ---------------------------------------------------------------- results as SQL (DuckDB)
# Each constant states a query's result over the ``brokers`` table in plain
# SQL; tests compare the Spark job with it.

_TRIM = r"regexp_replace({0}, '^\s+|\s+$', '', 'g')"

WHOLE_BROKERS_TABLE_SQL = "SELECT id, name, email, phone, country, joined_at FROM brokers"

BROKERS_PER_COUNTRY_SQL = f"""
SELECT NULLIF(lower({_TRIM.format('country')}), '') AS country, count(*) AS brokers
FROM brokers GROUP BY 1
"""

BROKERS_PER_EMAIL_DOMAIN_SQL = f"""
SELECT CASE WHEN strpos(email, '@') > 0
            THEN NULLIF(lower({_TRIM.format("regexp_extract(email, '@([^@]*)$', 1)")}), '') END AS domain,
       count(*) AS brokers
FROM brokers GROUP BY 1
"""

BROKERS_JOINED_PER_MONTH_SQL = """
SELECT month, joined, CAST(sum(joined) OVER (ORDER BY month) AS BIGINT) AS cumulative
FROM (SELECT CAST(date_trunc('month', joined_at) AS DATE) AS month, count(*) AS joined
      FROM brokers WHERE joined_at IS NOT NULL GROUP BY 1)
"""

CONTACT_QUALITY_BY_COUNTRY_SQL = f"""
SELECT NULLIF(lower({_TRIM.format('country')}), '') AS country, count(*) AS brokers,
       count(*) FILTER (WHERE coalesce(regexp_full_match(email, '[^@\\s]+@[^@\\s]+\\.[^@\\s]+'), false))
         AS valid_email,
       count(phone) AS with_phone,
       count(*) FILTER (WHERE phone IS NOT NULL AND NOT regexp_matches(phone, '[^0-9 +\\-()]')
                        AND length(regexp_replace(phone, '[^0-9]', '', 'g')) BETWEEN 7 AND 15) AS valid_phone
FROM brokers GROUP BY 1
"""

COUNTRY_SPELLINGS_SQL = f"""
SELECT NULLIF(lower({_TRIM.format('country')}), '') AS country, country AS spelling, count(*) AS brokers
FROM brokers GROUP BY country
"""

INVALID_BROKERS_SQL = f"""
SELECT id, reason FROM (
  SELECT id, CASE
    WHEN NOT coalesce(regexp_full_match(email, '[^@\\s]+@[^@\\s]+\\.[^@\\s]+'), false) THEN 'email'
    WHEN phone IS NOT NULL AND (regexp_matches(phone, '[^0-9 +\\-()]')
         OR length(regexp_replace(phone, '[^0-9]', '', 'g')) NOT BETWEEN 7 AND 15) THEN 'phone'
    WHEN coalesce({_TRIM.format('name')}, '') = '' THEN 'name' END AS reason
  FROM brokers)
WHERE reason IS NOT NULL
"""
