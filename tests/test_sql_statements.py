"""Each job against its DuckDB statement over the same input tables."""

import pytest

from strata.plans import audits, bronze_jobs, cleansing, directory, fetching, gold, history, publishing, quality
from tests.helpers import bag, duck

CASES = {
    "silver_clean": (cleansing.silver_clean, cleansing.SILVER_CLEAN_SQL),
    "normalize_case": (cleansing.normalize_case, cleansing.NORMALIZE_CASE_SQL),
    "clean_phone": (cleansing.clean_phone, cleansing.CLEAN_PHONE_SQL),
    "clean_country": (cleansing.clean_country, cleansing.CLEAN_COUNTRY_SQL),
    "clean_place": (cleansing.clean_place, cleansing.CLEAN_PLACE_SQL),
    "clean_address": (cleansing.clean_address, cleansing.CLEAN_ADDRESS_SQL),
    "collapse_spaces": (cleansing.collapse_spaces, cleansing.COLLAPSE_SPACES_SQL),
    "trim_fields": (cleansing.trim_fields, cleansing.TRIM_FIELDS_SQL),
    "unify_state": (cleansing.unify_state, cleansing.UNIFY_STATE_SQL),
    "unify_address": (cleansing.unify_address, cleansing.UNIFY_ADDRESS_SQL),
    "drop_redundant": (cleansing.drop_redundant, cleansing.DROP_REDUNDANT_SQL),
    "documents_place_clean": (cleansing.documents_place_clean, cleansing.DOCUMENTS_PLACE_CLEAN_SQL),
    "count_by_type": (gold.count_by_type, gold.COUNT_BY_TYPE_SQL),
    "count_by_location": (gold.count_by_location, gold.COUNT_BY_LOCATION_SQL),
    "count_by_type_location": (gold.count_by_type_location, gold.COUNT_BY_TYPE_LOCATION_SQL),
    "type_share_by_country": (gold.type_share_by_country, gold.TYPE_SHARE_BY_COUNTRY_SQL),
    "type_pivot_by_location": (gold.type_pivot_by_location, gold.TYPE_PIVOT_BY_LOCATION_SQL),
    "mart_reconciliation": (gold.mart_reconciliation, gold.MART_RECONCILIATION_SQL),
    "new_and_vanished": (history.new_and_vanished, history.NEW_AND_VANISHED_SQL),
    "id_conflicts": (history.id_conflicts, history.ID_CONFLICTS_SQL),
    "load_duplicates_report": (history.load_duplicates_report, history.LOAD_DUPLICATES_REPORT_SQL),
    "late_file_report": (history.late_file_report, history.LATE_FILE_REPORT_SQL),
    "quarantine_invalid_records": (quality.quarantine_invalid_records, quality.QUARANTINE_INVALID_RECORDS_SQL),
    "column_profile": (quality.column_profile, quality.COLUMN_PROFILE_SQL),
    "cleansing_impact_report": (quality.cleansing_impact_report, quality.CLEANSING_IMPACT_REPORT_SQL),
    "null_partition_report": (quality.null_partition_report, quality.NULL_PARTITION_REPORT_SQL),
    "case_split_locations": (quality.case_split_locations, quality.CASE_SPLIT_LOCATIONS_SQL),
    "location_spelling_variants": (quality.location_spelling_variants, quality.LOCATION_SPELLING_VARIANTS_SQL),
    "paged_source": (fetching.paged_source, fetching.PAGED_SOURCE_SQL),
    "fetch_run_summary": (fetching.fetch_run_summary, fetching.FETCH_RUN_SUMMARY_SQL),
    "page_validation": (fetching.page_validation, fetching.PAGE_VALIDATION_SQL),
    "fetch_resume_plan": (fetching.fetch_resume_plan, fetching.FETCH_RESUME_PLAN_SQL),
    "schema_drift_report": (fetching.schema_drift_report, fetching.SCHEMA_DRIFT_REPORT_SQL),
    "stale_bronze_files": (bronze_jobs.stale_bronze_files, bronze_jobs.STALE_BRONZE_FILES_SQL),
    "gold_marts": (publishing.gold_marts, gold.GOLD_MARTS_SQL),
    "mart_write": (publishing.mart_write, gold.GOLD_MARTS_SQL),
    "silver_refresh": (publishing.silver_refresh, publishing.SILVER_REFRESH_SQL),
    "partitioned_write": (publishing.partitioned_write, publishing.PARTITIONED_WRITE_SQL),
    "partitioned_scan": (publishing.partitioned_scan, publishing.PARTITIONED_SCAN_SQL),
    "medallion_refresh": (publishing.medallion_refresh, publishing.MEDALLION_REFRESH_SQL),
    "gold_daily_history": (directory.gold_daily_history, directory.GOLD_DAILY_HISTORY_SQL),
    "nearest_listings": (directory.nearest_listings, directory.NEAREST_LISTINGS_SQL),
    "snapshot_coverage": (audits.snapshot_coverage, audits.SNAPSHOT_COVERAGE_SQL),
    "coordinate_quality": (audits.coordinate_quality, audits.COORDINATE_QUALITY_SQL),
    "record_first_last_files": (audits.record_first_last_files, audits.RECORD_FIRST_LAST_FILES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, data_dir, name):
    folder = f"{data_dir}/sf0.01"
    job, sql = CASES[name]
    df = job(spark, folder)
    cols, expected = duck(folder, sql)
    assert df.columns == cols
    assert bag(df.collect()) == bag(expected)


def test_latency_counts_and_percentile_bounds(spark, data_dir):
    import math
    folder = f"{data_dir}/sf0.01"
    got = {r["source_id"]: r for r in fetching.fetch_latency_percentiles(spark, folder).collect()}
    _, counts = duck(folder, fetching.FETCH_LATENCY_COUNTS_SQL)
    assert {r[0]: (r[1], r[2]) for r in counts} == {k: (v["requests"], v["errors"]) for k, v in got.items()}
    _, lat = duck(folder, """SELECT r.source_id, list(elapsed_ms ORDER BY elapsed_ms) FROM
        (SELECT DISTINCT ON (fetch_id) * FROM api_pages) p JOIN fetch_runs r USING (run_id)
        WHERE elapsed_ms IS NOT NULL GROUP BY 1""")
    for source, values in lat:
        n = len(values)
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[source][col]]
            assert any(abs(rk - target) <= max(1, 0.01 * n) for rk in ranks)
