"""Every query with a fixed result against its reference SQL, on two table folders."""

from __future__ import annotations

import pytest

from parcelflow import jobs
from parcelflow.operators import audit_sql, merge_sql, profile_sql, quality_sql
from parcelflow.plans import analytics_sql, loads_sql
from parcelflow.sources import csv_files_sql, landing_sql, tables_sql
from tests.compare import assert_same, duck

CASES = {
    "check_not_null": (jobs.check_not_null, quality_sql.NULL_REQUIRED_FIELDS_SQL),
    "check_unique": (jobs.check_unique, quality_sql.REPEATED_IDS_SQL),
    "check_accepted_values": (jobs.check_accepted_values, quality_sql.UNACCEPTED_CODES_SQL),
    "check_relationship": (jobs.check_relationship, quality_sql.BROKEN_RELATIONSHIPS_SQL),
    "check_positive_price": (jobs.check_positive_price, quality_sql.NON_POSITIVE_PRICES_SQL),
    "check_no_future_dates": (jobs.check_no_future_dates, quality_sql.FUTURE_SALES_SQL),
    "quality_report": (jobs.quality_report, quality_sql.QUALITY_REPORT_SQL),
    "merge_changes": (jobs.merge_changes, merge_sql.CHANGE_MERGE_SQL),
    "merge_delete": (jobs.merge_delete, merge_sql.DELETE_MERGE_SQL),
    "merge_update": (jobs.merge_update, merge_sql.UPDATE_MERGE_SQL),
    "merge_add": (jobs.merge_add, merge_sql.ADD_MERGE_SQL),
    "feed_conflicts": (jobs.feed_conflicts, merge_sql.FEED_CONFLICTS_SQL),
    "merge_counts": (jobs.merge_counts, merge_sql.MERGE_COUNTS_SQL),
    "reconcile_before": (jobs.reconcile_before, merge_sql.RECONCILE_BEFORE_SQL),
    "reconcile_after": (jobs.reconcile_after, merge_sql.RECONCILE_AFTER_SQL),
    "strict_load": (jobs.strict_load, landing_sql.FILE_LOADABILITY_SQL),
    "csv_scan": (jobs.csv_scan, landing_sql.PARSED_RECORDS_SQL),
    "csv_scan_header": (jobs.csv_scan_header, landing_sql.PARSED_RECORDS_AFTER_HEADER_SQL),
    "stage_with_lineage": (jobs.stage_with_lineage, landing_sql.STAGED_ANNUAL_FILE_SQL),
    "merge_insert_only": (jobs.merge_insert_only, landing_sql.INSERT_ONLY_MERGE_SQL),
    "file_checksums": (jobs.file_checksums, landing_sql.FILE_DIGESTS_SQL),
    "landing_manifest": (jobs.landing_manifest, landing_sql.LANDING_MANIFEST_SQL),
    "new_annual_files": (jobs.new_annual_files, landing_sql.NEW_ANNUAL_FILES_SQL),
    "changed_monthly_files": (jobs.changed_monthly_files, landing_sql.CHANGED_MONTHLY_FILES_SQL),
    "landing_gate": (jobs.landing_gate, landing_sql.LANDING_GATE_SQL),
    "landing_keys": (jobs.landing_keys, landing_sql.LANDING_KEYS_SQL),
    "audit_assign_ids": (jobs.audit_assign_ids, audit_sql.NEXT_AUDIT_IDS_SQL),
    "audit_update": (jobs.audit_update, audit_sql.LATEST_EVENT_APPLIED_SQL),
    "audit_lifecycle": (jobs.audit_lifecycle, audit_sql.EVENTS_FOLDED_SQL),
    "ledger_latest_status": (jobs.ledger_latest_status, audit_sql.LATEST_FILE_STATUS_SQL),
    "status_counts": (jobs.status_counts, profile_sql.FEED_STATUS_COUNTS_SQL),
    "key_cardinality": (jobs.key_cardinality, profile_sql.KEY_CARDINALITY_SQL),
    "row_counts": (jobs.row_counts, profile_sql.OBJECT_SIZES_SQL),
    "unparseable_values": (jobs.unparseable_values, profile_sql.UNPARSEABLE_TEXTS_SQL),
    "surrogate_key_collisions": (jobs.surrogate_key_collisions, profile_sql.KEY_COLLISIONS_SQL),
    "monthly_sales_summary": (jobs.monthly_sales_summary, profile_sql.MONTHLY_SALES_SQL),
    "unmatched_fact_keys": (jobs.unmatched_fact_keys, quality_sql.UNMATCHED_FACT_KEYS_SQL),
    "orphan_null_profile": (jobs.orphan_null_profile, quality_sql.ORPHAN_NULL_PROFILE_SQL),
    "top_orphan_addresses": (jobs.top_orphan_addresses, quality_sql.TOP_ORPHAN_ADDRESSES_SQL),
    "duplicate_keys": (jobs.duplicate_keys, profile_sql.TOP_REPEATED_IDS_SQL),
    "duplicate_conflicts": (jobs.duplicate_conflicts, profile_sql.TOP_REPEATED_ID_CONFLICTS_SQL),
    "hot_address_profile": (jobs.hot_address_profile, analytics_sql.BUSIEST_POSTCODES_SQL),
    "repeat_sales": (jobs.repeat_sales, analytics_sql.REPEAT_SALES_SQL),
    "export_csv": (jobs.export_csv, csv_files_sql.EXPORTED_FIELDS_SQL),
    "audit_register": (jobs.audit_register, audit_sql.REGISTERED_LEDGER_SQL),
    "backup_restore": (jobs.backup_restore, loads_sql.RESTORED_RAW_SQL),
    "merge_test_cycle": (jobs.merge_test_cycle, loads_sql.REHEARSAL_SQL),
    "truncate_all": (jobs.truncate_all, loads_sql.TRUNCATED_SIZES_SQL),
    "column_dictionary": (jobs.input_columns, tables_sql.INPUT_COLUMNS_SQL),
    "annual_load": (jobs.annual_load, loads_sql.ANNUAL_LOAD_SQL),
    "stale_ledger_files": (jobs.stale_ledger_files, audit_sql.STALE_LEDGER_FILES_SQL),
    "monthly_load": (jobs.monthly_load, loads_sql.MONTHLY_LOAD_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, name, folder):
    job, sql = CASES[name]
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), duck(d), sql)
