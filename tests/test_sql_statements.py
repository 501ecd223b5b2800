"""Queries whose result plain SQL can state, compared with that SQL in DuckDB."""

from __future__ import annotations

import pytest

from landfall.plans import baskets, brokers, collections, readings, sales
from tests.helpers import assert_same, duck, sql_rows

CASES = [
    (brokers.snapshot_brokers_json, brokers.WHOLE_BROKERS_TABLE_SQL),
    (brokers.snapshot_brokers_parquet, brokers.WHOLE_BROKERS_TABLE_SQL),
    (brokers.read_brokers_split_scan, brokers.WHOLE_BROKERS_TABLE_SQL),
    (brokers.brokers_by_country, brokers.BROKERS_PER_COUNTRY_SQL),
    (brokers.brokers_email_domains, brokers.BROKERS_PER_EMAIL_DOMAIN_SQL),
    (brokers.brokers_joined_per_month, brokers.BROKERS_JOINED_PER_MONTH_SQL),
    (brokers.brokers_quarantine_invalid, brokers.INVALID_BROKERS_SQL),
    (brokers.broker_contact_quality_by_country, brokers.CONTACT_QUALITY_BY_COUNTRY_SQL),
    (brokers.broker_country_spellings, brokers.COUNTRY_SPELLINGS_SQL),
    (collections.merged_collection_fill_rates, collections.FILL_RATES_SQL),
    (collections.installation_status_by_country, collections.STATUS_BY_COUNTRY_SQL),
    (collections.installation_capacity_by_month, collections.CAPACITY_BY_MONTH_SQL),
    (sales.sales_quarantine_reasons, sales.QUARANTINE_REASONS_SQL),
    (collections.tag_collection_source, collections.TAGGED_PRODUCTS_SQL),
    (collections.union_collections_by_name, collections.MERGED_COLLECTIONS_SQL),
    (collections.merge_collections_snapshot, collections.MERGED_COLLECTIONS_SQL),
    (collections.compact_snapshot_files, collections.COMPACTED_COLLECTIONS_SQL),
    (collections.merge_collections_parquet_by_source, collections.COLLECTIONS_BY_SOURCE_SQL),
    (collections.installations_flat, collections.FLAT_INSTALLATIONS_SQL),
    (collections.installation_capacity_rollup, collections.CAPACITY_ROLLUP_SQL),
    (collections.repeated_installation_documents, collections.REPEATED_INSTALLATIONS_SQL),
    (collections.country_coverage, collections.COUNTRY_COVERAGE_SQL),
    (collections.products_specs_flat, collections.FLAT_PRODUCT_SPECS_SQL),
    (collections.products_repeated_skus, collections.REPEATED_SKUS_SQL),
    (collections.product_price_by_category, collections.PRICE_BY_CATEGORY_SQL),
    (readings.topic_partition_offset_audit, readings.PARTITION_OFFSET_AUDIT_SQL),
    (readings.topic_partition_balance_per_day, readings.PARTITION_BALANCE_SQL),
    (readings.retry_rate_per_day, readings.RETRY_RATE_SQL),
    (sales.sales_typed_quarantine, sales.VALID_SALES_SQL),
    (sales.sales_total_mismatch, sales.TOTAL_MISMATCH_SQL),
    (sales.sales_daily_region_totals, sales.DAILY_REGION_TOTALS_SQL),
    (sales.sales_region_category_cube, sales.REGION_CATEGORY_CUBE_SQL),
    (sales.sales_top_products, sales.TOP_PRODUCTS_SQL),
    (sales.sales_customer_running_total, sales.CUSTOMER_RUNNING_TOTAL_SQL),
    (sales.sales_distinct_lines, sales.DISTINCT_LINES_SQL),
    (sales.sales_region_category_pivot, sales.REGION_CATEGORY_PIVOT_SQL),
    (sales.sales_moving_average_7d, sales.MOVING_AVERAGE_7D_SQL),
    (sales.sales_customer_rank_in_region, sales.CUSTOMER_RANK_IN_REGION_SQL),
    (sales.sales_by_catalog_category, sales.SALES_BY_CATALOG_CATEGORY_SQL),
    (sales.sales_unmatched_products, sales.UNMATCHED_PRODUCTS_SQL),
    (baskets.products_bought_together, baskets.PRODUCT_PAIRS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), sql_rows(duck(tables), sql))
