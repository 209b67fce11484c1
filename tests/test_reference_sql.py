"""Every table query against its reference SQL, on the smallest tables and the odd tables."""

import pytest

from adledger.plans import reference_sql as ref
from adledger.plans import table_queries as tq
from compare import diff, duckdb_rows

PAIRS = {
    "entity_metrics": ref.ENTITY_METRICS_SQL,
    "entity_metrics_filtered": ref.ENTITY_METRICS_SEARCH_SQL,
    "entity_lookup": ref.ENTITY_LOOKUP_SQL,
    "entity_metrics_by_date_range": ref.ENTITY_METRICS_APRIL_SQL,
    "top_entities": ref.TOP_ENTITIES_SQL,
    "top_source": ref.TOP_SOURCE_SQL,
    "contract_check": ref.CONTRACT_CHECK_SQL,
    "rejection_reasons": ref.REJECTION_REASONS_SQL,
    "rejection_reason_counts": ref.REJECTION_REASON_COUNTS_SQL,
    "valid_events": ref.VALID_EVENTS_SQL,
    "quarantine_rows": ref.QUARANTINE_ROWS_SQL,
    "coerce_measures": ref.COERCE_MEASURES_SQL,
    "normalize_timestamps": ref.NORMALIZE_TIMESTAMPS_SQL,
    "row_rates": ref.ROW_RATES_SQL,
    "dedup_first": ref.DEDUP_FIRST_SQL,
    "new_events": ref.NEW_EVENTS_SQL,
    "partitions_touched": ref.PARTITIONS_TOUCHED_SQL,
    "duplicate_conflicts": ref.DUPLICATE_CONFLICTS_SQL,
    "ingest_batch": ref.INGEST_BATCH_SQL,
    "ingest_first_load": ref.INGEST_FIRST_LOAD_SQL,
    "ingest_text_batch": ref.INGEST_TEXT_BATCH_SQL,
    "csv_scan": ref.CSV_SCAN_SQL,
    "text_quarantine_rows": ref.TEXT_QUARANTINE_ROWS_SQL,
    "ingest_then_top_entities": ref.TOP_AFTER_INGEST_SQL,
    "serve_entity_requests": ref.SERVE_REQUESTS_SQL,
    "validation_counts": ref.VALIDATION_COUNTS_SQL,
    "ingest_all_landed": ref.INGEST_ALL_LANDED_SQL,
    "quarantine_sink": ref.QUARANTINE_SINK_SQL,
    "strict_validation": ref.STRICT_VALIDATION_SQL,
    "dataset_integrity_check": ref.DATASET_INTEGRITY_SQL,
    "stored_conflicts": ref.STORED_CONFLICTS_SQL,
    "partitioned_write": ref.PARTITIONED_WRITE_SQL,
    "daily_entity_metrics": ref.DAILY_ENTITY_METRICS_SQL,
    "quarantine_by_file": ref.QUARANTINE_BY_FILE_SQL,
    "late_events": ref.LATE_EVENTS_SQL,
    "spend_reconciliation": ref.SPEND_RECONCILIATION_SQL,
    "ingest_then_restatements": ref.INGEST_THEN_RESTATEMENTS_SQL,
    "recover_refused_files": ref.RECOVER_REFUSED_FILES_SQL,
}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_reference(spark, data_root, tables, name):
    folder = f"{data_root}/{tables}"
    result = getattr(tq, name)(spark, folder)
    columns, expected = duckdb_rows(folder, PAIRS[name])
    assert result.columns == columns
    only_spark, only_reference = diff([tuple(r) for r in result.collect()], expected)
    assert not only_spark and not only_reference, (list(only_spark)[:3], list(only_reference)[:3])
