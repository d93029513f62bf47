"""Each query against its reference SQL, run by DuckDB over the same stored tables."""

import datetime as dt
import decimal

import duckdb
import pytest

from strata.plans import changes, diagnostics, expectations, gold, governance, primitives, reports, silver, statements

CASES = [
    (silver.clean_customers_job, silver.CLEAN_CUSTOMERS_SQL),
    (silver.clean_accounts_job, silver.CLEAN_ACCOUNTS_SQL),
    (silver.clean_transactions_job, silver.CLEAN_TRANSACTIONS_SQL),
    (silver.clean_branches_job, silver.CLEAN_BRANCHES_SQL),
    (gold.transactions_enriched_job, gold.ENRICHED_SQL),
    (gold.last_activity_job, gold.LAST_ACTIVITY_SQL),
    (gold.txn_summary_by_region_job, gold.TXN_SUMMARY_BY_REGION_SQL),
    (gold.customer_lifetime_value_job, gold.CUSTOMER_LIFETIME_VALUE_SQL),
    (gold.dormant_account_alerts_job, gold.DORMANT_ACCOUNT_ALERTS_SQL),
    (gold.activity_flag_counts_job, gold.ACTIVITY_FLAG_COUNTS_SQL),
    (gold.customers_secure_view_job, gold.CUSTOMERS_SECURE_VIEW_SQL),
    (gold.customers_secure_table_job, gold.CUSTOMERS_SECURE_TABLE_SQL),
    (reports.regional_volume_job, reports.REGIONAL_VOLUME_SQL),
    (reports.outreach_list_job, reports.OUTREACH_LIST_SQL),
    (reports.top_customers_job, reports.TOP_CUSTOMERS_SQL),
    (reports.window_rank_job, reports.WINDOW_RANK_SQL),
    (reports.category_summary_job, reports.CATEGORY_SUMMARY_SQL),
    (reports.monthly_flow_by_region_job, reports.MONTHLY_FLOW_BY_REGION_SQL),
    (reports.merchant_spend_summary_job, reports.MERCHANT_SPEND_SUMMARY_SQL),
    (reports.customer_360_job, reports.CUSTOMER_360_SQL),
    (reports.branch_performance_job, reports.BRANCH_PERFORMANCE_SQL),
    (reports.inventory_status_job, reports.INVENTORY_STATUS_SQL),
    (reports.channel_mix_by_region_job, reports.CHANNEL_MIX_BY_REGION_SQL),
    (reports.status_activity_mismatch_job, reports.STATUS_ACTIVITY_MISMATCH_SQL),
    (reports.late_arrival_report_job, reports.LATE_ARRIVAL_REPORT_SQL),
    (reports.duplicate_transaction_audit_job, reports.DUPLICATE_TRANSACTION_AUDIT_SQL),
    (expectations.expect_warn_job, expectations.EXPECT_WARN_SQL),
    (expectations.expect_drop_job, expectations.EXPECT_DROP_SQL),
    (expectations.expect_all_job, expectations.EXPECT_ALL_SQL),
    (expectations.expect_fail_job, expectations.EXPECT_FAIL_SQL),
    (diagnostics.null_audit_job, diagnostics.NULL_AUDIT_SQL),
    (diagnostics.orphan_audit_job, diagnostics.ORPHAN_AUDIT_SQL),
    (diagnostics.pii_leak_audit_job, diagnostics.PII_LEAK_AUDIT_SQL),
    (diagnostics.string_hygiene_audit_job, diagnostics.STRING_HYGIENE_AUDIT_SQL),
    (diagnostics.row_count_parity_job, diagnostics.ROW_COUNT_PARITY_SQL),
    (diagnostics.table_inventory_job, diagnostics.TABLE_INVENTORY_SQL),
    (changes.cdc_scd1_job, changes.CDC_SCD1_SQL),
    (changes.cdc_scd2_job, changes.CDC_SCD2_SQL),
    (changes.scd2_tracked_columns_change_job, changes.SCD2_TRACKED_COLUMNS_CHANGE_SQL),
    (changes.snapshot_as_of_job, changes.SNAPSHOT_AS_OF_SQL),
    (changes.merge_with_delete_job, changes.MERGE_WITH_DELETE_SQL),
    (changes.segment_migration_job, changes.SEGMENT_MIGRATION_SQL),
    (governance.row_filter_job, governance.ROW_FILTER_SQL),
    (governance.column_mask_job, governance.COLUMN_MASK_SQL),
    (governance.python_udf_job, governance.PYTHON_UDF_SQL),
    (governance.threshold_alert_job, governance.THRESHOLD_ALERT_SQL),
    (governance.query_log_failures_job, governance.QUERY_LOG_FAILURES_SQL),
    (governance.principal_usage_summary_job, governance.PRINCIPAL_USAGE_SUMMARY_SQL),
    (statements.monthly_account_statements_job, statements.MONTHLY_ACCOUNT_STATEMENTS_SQL),
    (statements.month_close_restatement_job, statements.MONTH_CLOSE_RESTATEMENT_SQL),
    (primitives.table_scan, primitives.TABLE_SCAN_SQL),
    (primitives.ingest_stamp, primitives.INGEST_STAMP_SQL),
    (primitives.table_create_append, primitives.TABLE_CREATE_APPEND_SQL),
    (primitives.table_replace, primitives.TABLE_REPLACE_SQL),
    (primitives.view_create, primitives.VIEW_CREATE_SQL),
    (primitives.staging_view, primitives.STAGING_VIEW_SQL),
    (primitives.materialized_view, primitives.MATERIALIZED_VIEW_SQL),
    (primitives.project_columns, primitives.PROJECT_COLUMNS_SQL),
    (primitives.filter_predicates, primitives.FILTER_PREDICATES_SQL),
    (primitives.like_patterns, primitives.LIKE_PATTERNS_SQL),
    (primitives.case_when_flags, primitives.CASE_WHEN_FLAGS_SQL),
    (primitives.cte_scalar_subquery, primitives.CTE_SCALAR_SUBQUERY_SQL),
    (primitives.normalize_text, primitives.NORMALIZE_TEXT_SQL),
    (primitives.blank_to_default_job, primitives.BLANK_TO_DEFAULT_SQL),
    (primitives.concat_strings, primitives.CONCAT_STRINGS_SQL),
    (primitives.split_element, primitives.SPLIT_ELEMENT_SQL),
    (primitives.substring_ends, primitives.SUBSTRING_ENDS_SQL),
    (primitives.regex_replace, primitives.REGEX_REPLACE_SQL),
    (primitives.parse_timestamp, primitives.PARSE_TIMESTAMP_SQL),
    (primitives.date_parts, primitives.DATE_PARTS_SQL),
    (primitives.days_between_job, primitives.DAYS_BETWEEN_SQL),
    (primitives.age_years_job, primitives.AGE_YEARS_SQL),
    (primitives.left_join, primitives.LEFT_JOIN_SQL),
    (primitives.anti_join, primitives.ANTI_JOIN_SQL),
    (primitives.count_distinct, primitives.COUNT_DISTINCT_SQL),
    (primitives.limit_preview, primitives.LIMIT_PREVIEW_SQL),
    (primitives.union_all, primitives.UNION_ALL_SQL),
    (primitives.mask_ssn, primitives.MASK_SSN_SQL),
    (primitives.mask_email, primitives.MASK_EMAIL_SQL),
    (primitives.mask_phone, primitives.MASK_PHONE_SQL),
    (primitives.mask_account, primitives.MASK_ACCOUNT_SQL),
    (primitives.mask_address, primitives.MASK_ADDRESS_SQL),
]

# Sorted-row comparison needs a unique result; with repeated keys these
# queries pick one of several equally valid rows (first of equal keys).
KEYED_PICKS = {reports.top_customers_job, reports.outreach_list_job, primitives.limit_preview}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted(repr(tuple(_norm(x) for x in r)) for r in rows)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in folder.glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_query_matches_reference_sql(spark, data_dir, job, sql, scale):
    if scale == "odd" and job in KEYED_PICKS:
        pytest.skip("ties among repeated keys have several valid answers")
    folder = data_dir / scale
    got = _rows(job(spark, str(folder)).collect())
    want = _rows(_duck(folder).execute(sql).fetchall())
    assert got == want
