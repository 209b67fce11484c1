"""Runnable jobs over a folder of landed and processed tables.

Each function takes a Spark session and a folder holding ``raw_events``,
``export_lines``, ``batches``, ``stored_events`` and ``query_requests`` as
Parquet, and returns a DataFrame.  Jobs that write (loads, sinks, rewrites) work
in a new folder under the session's checkpoint folder and start the processed
dataset there from ``stored_events``; they return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.functions.numbers import cost_value, count_value
from adledger.functions.rates import safe_ratio
from adledger.functions.timestamps import utc_date, with_event_time
from adledger.operators import contract, dedup, merge, metrics, quality, reconciliation, validation
from adledger.operators.events import processed_events
from adledger.operators.restatements import restated_figures
from adledger.plans.ingest import LoadPaths, ingest, report_frame, run_load
from adledger.plans.replay import replay_files
from adledger.plans.retention import Retention, expire_events
from adledger.schema import EVENT_COLUMNS, LANDED_FIELDS, QUARANTINE_COLUMNS
from adledger.session import new_run_folder
from adledger.sources import dataset as ds
from adledger.sources.csv_text import csv_scan as scan_text
from adledger.sources.csv_text import text_lines
from adledger.sources.landing import field_lines, read_table
from adledger.sources.sinks import read_quarantine, read_report, write_quarantine

# The benchmarked lookup: one campaign on one channel.
LOOKUP_SOURCE = "search"
LOOKUP_ENTITY = "cmp-000-00042"
# The channel of the filtered listing.
FILTER_SOURCE = "search"
# The month of the date-range listing, inclusive.
RANGE_FIRST_DATE = "2025-04-01"
RANGE_LAST_DATE = "2025-04-30"
# The first date that the retention job keeps.
KEEP_FROM = dt.date(2025, 4, 1)
# Names that exporters have given to required columns, and what they mean.
RENAMED_COLUMNS = {"event_ts": "event_timestamp", "Clicks": "clicks"}


def stored_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{tables_dir.rstrip('/')}/stored_events.parquet"
    return ds.read_dataset(spark, path).select(*EVENT_COLUMNS)


def landed_field_lines(
    spark: SparkSession, tables_dir: str, drop_copies: bool = True
) -> DataFrame:
    return field_lines(
        read_table(spark, tables_dir, "raw_events"),
        read_table(spark, tables_dir, "batches"),
        drop_copies,
    )


def landed_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_lines(
        read_table(spark, tables_dir, "export_lines"), read_table(spark, tables_dir, "batches")
    )


def tagged_field_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.tag_lines(landed_field_lines(spark, tables_dir))


def winning_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Copies of a line share its event id, so keeping the first line per id drops them too.
    lines = landed_field_lines(spark, tables_dir, drop_copies=False)
    valid = validation.valid_lines(validation.tag_lines(lines))
    return processed_events(dedup.first_valid(valid), keep=("batch_id", "line_no"))


def all_landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    fields = landed_field_lines(spark, tables_dir, drop_copies=False)
    return fields.unionByName(landed_text_lines(spark, tables_dir))


def work_paths(spark: SparkSession, job: str, with_stored: str | None) -> LoadPaths:
    run = new_run_folder(spark, job)
    paths = LoadPaths(f"{run}/events", f"{run}/quarantine", f"{run}/report")
    if with_stored is not None:
        ds.write_events(stored_table(spark, with_stored), paths.dataset)
    return paths


# ---- validation and typing of landed lines -------------------------------------------


def contract_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files whose header lacks a required column, with the refusal message."""
    return contract.contract_check(read_table(spark, tables_dir, "batches"))


def rejection_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line of a parsed file with the rules it breaks ('' when valid)."""
    return tagged_field_lines(spark, tables_dir).select("batch_id", "line_no", "rejection_reason")


def rejection_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined lines per distinct rejection reason."""
    return validation.rejection_reason_counts(tagged_field_lines(spark, tables_dir))


def valid_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines breaking no rule, before deduplication, with their landed text."""
    valid = validation.valid_lines(tagged_field_lines(spark, tables_dir))
    return valid.select("batch_id", "line_no", *LANDED_FIELDS)


def quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected landed lines with their landed text and reasons."""
    rows = validation.quarantine_rows(tagged_field_lines(spark, tables_dir))
    write_quarantine(rows, work_paths(spark, "quarantine_rows", None).quarantine)
    return rows


def strict_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First failing whole-file check per parsed file, or null."""
    return validation.strict_validation(
        landed_field_lines(spark, tables_dir), read_table(spark, tables_dir, "batches")
    )


def validation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines failing each strict check, counted independently."""
    return validation.validation_counts(landed_field_lines(spark, tables_dir))


def coerce_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed measure text as typed numbers; unparseable text is null."""
    lines = landed_field_lines(spark, tables_dir)
    return lines.select(
        "batch_id",
        "line_no",
        count_value(F.col("impressions")).alias("impressions"),
        count_value(F.col("clicks")).alias("clicks"),
        cost_value(F.col("cost")).alias("cost"),
    )


def normalize_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed event times as UTC instants with their UTC event date."""
    lines = with_event_time(landed_field_lines(spark, tables_dir), "event_timestamp", "_ts")
    return lines.select(
        "batch_id",
        "line_no",
        F.col("_ts").alias("event_timestamp"),
        utc_date(F.col("_ts")).alias("event_date"),
    )


def row_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CTR and CPC of each valid landed line, 0.0 on a zero denominator."""
    valid = validation.valid_lines(tagged_field_lines(spark, tables_dir))
    return valid.select(
        "batch_id",
        "line_no",
        safe_ratio(F.col("clicks_value"), F.col("impressions_value")).alias("ctr"),
        safe_ratio(F.col("cost_value"), F.col("clicks_value")).alias("cpc"),
    )


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed CSV text bound to named fields by each file's header, malformed lines flagged."""
    return scan_text(read_table(spark, tables_dir, "export_lines"))


def quarantine_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined lines per landed parsed file, exporter and reason."""
    return validation.rejections_by_file(
        tagged_field_lines(spark, tables_dir), read_table(spark, tables_dir, "batches")
    )


def exporter_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected and repeated lines per exporter, over parsed and CSV text files."""
    batches = read_table(spark, tables_dir, "batches")
    lines = landed_field_lines(spark, tables_dir).unionByName(landed_text_lines(spark, tables_dir))
    return validation.exporter_quality(
        validation.tag_lines(lines), batches, contract.contract_check(batches)
    )


def text_quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines of CSV text files, raw line and reasons (malformed last)."""
    tagged = validation.tag_lines(landed_text_lines(spark, tables_dir))
    columns = ["batch_id", "line_no", "line", "rejection_reason"]
    rows = validation.rejected_lines(tagged).select(*columns)
    write_quarantine(rows, work_paths(spark, "text_quarantine_rows", None).quarantine)
    return rows


# ---- deduplication and merge ---------------------------------------------------------


def dedup_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest valid line per event id in arrival order."""
    return winning_lines(spark, tables_dir).select("event_id", "batch_id", "line_no")


def duplicate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids on several valid lines: line and payload counts and the winning line."""
    return dedup.duplicate_conflicts(validation.valid_lines(tagged_field_lines(spark, tables_dir)))


def new_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated incoming events whose id is not stored yet, across all dates."""
    fresh = merge.new_events(winning_lines(spark, tables_dir), stored_table(spark, tables_dir))
    return fresh.select("event_id", "batch_id", "line_no")


def stored_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming winners dropped because their id is stored, with the differing fields."""
    return merge.stored_conflicts(winning_lines(spark, tables_dir), stored_table(spark, tables_dir))


def partitions_touched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date partitions a load writes into, with rows inserted and rows already there."""
    stored = stored_table(spark, tables_dir)
    return merge.partitions_touched(merge.new_events(winning_lines(spark, tables_dir), stored), stored)


def late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: new events, late ones (over a day before receipt) and the largest lag."""
    fresh = merge.new_events(winning_lines(spark, tables_dir), stored_table(spark, tables_dir))
    return merge.late_inserts(fresh, read_table(spark, tables_dir, "batches"))


def incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events as they are, plus the landed events that are new, flagged ``inserted``."""
    paths = work_paths(spark, "incremental_merge", tables_dir)
    return merge.incremental_merge(spark, paths.dataset, winning_lines(spark, tables_dir))


# ---- loads -----------------------------------------------------------------------------


def ingest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every accepted parsed file into the dataset started from ``stored_events``."""
    paths = work_paths(spark, "ingest_batch", tables_dir)
    return ingest(spark, landed_field_lines(spark, tables_dir, drop_copies=False), paths)


def ingest_first_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the dataset from scratch out of every accepted parsed file."""
    paths = work_paths(spark, "ingest_first_load", None)
    return ingest(spark, landed_field_lines(spark, tables_dir, drop_copies=False), paths)


def ingest_text_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the files that landed as CSV text into the dataset."""
    paths = work_paths(spark, "ingest_text_batch", tables_dir)
    return ingest(spark, landed_text_lines(spark, tables_dir), paths)


def ingest_all_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load parsed files and CSV text files in one run with one arrival order."""
    paths = work_paths(spark, "ingest_all_landed", tables_dir)
    lines = landed_field_lines(spark, tables_dir, drop_copies=False).unionByName(landed_text_lines(spark, tables_dir))
    return ingest(spark, lines, paths)


def ingest_then_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load everything landed, then list the daily figures that late events have changed."""
    paths = work_paths(spark, "ingest_then_restatements", tables_dir)
    paths = replace(paths, inserted=f"{paths.dataset}-inserted")
    run_load(spark, all_landed_lines(spark, tables_dir), paths)
    inserted = ds.read_dataset_or_empty(spark, paths.inserted, merge_schema=False)
    return restated_figures(ds.read_dataset(spark, paths.dataset, merge_schema=False), inserted)


def recover_refused_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load everything landed, then the CSV files refused only because columns were renamed."""
    paths = work_paths(spark, "recover_refused_files", tables_dir)
    run_load(spark, all_landed_lines(spark, tables_dir), paths)
    recovered = text_lines(
        read_table(spark, tables_dir, "export_lines"),
        read_table(spark, tables_dir, "batches"),
        RENAMED_COLUMNS,
    )
    return ingest(
        spark, recovered, replace(paths, add_to_quarantine=True, report=f"{paths.report}-recovery")
    )


def spend_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and spend of every landed file by what a load of everything makes of them."""
    batches = read_table(spark, tables_dir, "batches")
    refused = reconciliation.refused_lines(
        read_table(spark, tables_dir, "raw_events"), read_table(spark, tables_dir, "export_lines"), batches
    )
    outcomes = reconciliation.line_outcomes(
        all_landed_lines(spark, tables_dir), refused, stored_table(spark, tables_dir)
    )
    return reconciliation.spend_by_outcome(outcomes, batches)


def expire_old_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load everything landed, expire events before a date, and load the same files again."""
    paths = work_paths(spark, "expire_old_events", tables_dir)
    lines = landed_field_lines(spark, tables_dir, drop_copies=False).unionByName(
        landed_text_lines(spark, tables_dir)
    )
    run_load(spark, lines, paths)
    retention = Retention(KEEP_FROM, f"{paths.dataset}-expired-ids")
    expire_events(spark, paths.dataset, retention)
    # The second load also replaces the quarantine by one without expired files.
    run_load(spark, lines, paths, allow_empty=True, retention=retention)
    return ds.read_dataset_or_empty(spark, paths.dataset)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality report of loading every accepted parsed file."""
    paths = work_paths(spark, "quality_report", tables_dir)
    return report_frame(spark, run_load(spark, landed_field_lines(spark, tables_dir, drop_copies=False), paths))


def report_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality report as written to JSON after the dataset write, read back."""
    paths = work_paths(spark, "report_sink", tables_dir)
    run_load(spark, landed_field_lines(spark, tables_dir, drop_copies=False), paths)
    return read_report(spark, paths.report)


def ingest_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report of loading the same files a second time: it changes nothing."""
    paths = work_paths(spark, "ingest_rerun", tables_dir)
    lines = landed_field_lines(spark, tables_dir, drop_copies=False)
    run_load(spark, lines, paths)
    return report_frame(spark, run_load(spark, lines, paths))


def batch_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One load per parsed file in arrival order, with one report row per file."""
    paths = work_paths(spark, "batch_replay", tables_dir)
    root = paths.dataset.rsplit("/", 1)[0]
    return replay_files(
        spark,
        read_table(spark, tables_dir, "raw_events"),
        read_table(spark, tables_dir, "batches"),
        root,
        paths.dataset,
    )


def ingest_then_top_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed files, then rank the 100 biggest spenders of the merged dataset."""
    merged = ingest_batch(spark, tables_dir)
    return metrics.top_entities(merged)


def ingest_then_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed files, then the one-row overview of the merged dataset."""
    merged = ingest_batch(spark, tables_dir)
    return metrics.summary_metrics(merged)


# ---- sources and sinks -----------------------------------------------------------------


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The processed dataset read through the dataset reader (single-file form)."""
    return ds.read_dataset(spark, f"{tables_dir.rstrip('/')}/stored_events.parquet")


def partitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per date folder of the merged dataset a load writes, read back from disk."""
    paths = work_paths(spark, "partitioned_write", tables_dir)
    run_load(spark, landed_field_lines(spark, tables_dir, drop_copies=False), paths)
    return ds.partition_row_counts(spark, paths.dataset)


def safe_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the whole dataset in place with the load's merged rows, then read it back."""
    paths = work_paths(spark, "safe_replace", tables_dir)
    run_load(spark, landed_field_lines(spark, tables_dir, drop_copies=False), paths, mode="replace")
    return ds.read_dataset(spark, paths.dataset)


def quarantine_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine written as headed CSV and read back as text."""
    paths = work_paths(spark, "quarantine_sink", None)
    write_quarantine(validation.quarantine_rows(tagged_field_lines(spark, tables_dir)), paths.quarantine)
    return read_quarantine(spark, paths.quarantine, QUARANTINE_COLUMNS)


# ---- metrics over the processed dataset ------------------------------------------------


def entity_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend, impressions, clicks, CTR and CPC per campaign and channel."""
    return metrics.entity_metrics(stored_table(spark, tables_dir))


def entity_metrics_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign and channel metrics of one channel, filtered before grouping."""
    return metrics.entity_metrics(stored_table(spark, tables_dir), source=FILTER_SOURCE)


def daily_entity_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign and channel metrics per UTC event date."""
    return metrics.daily_entity_metrics(stored_table(spark, tables_dir))


def entity_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of one campaign on one channel, filters pushed into the scan."""
    return metrics.entity_metrics(
        stored_table(spark, tables_dir), source=LOOKUP_SOURCE, entity_id=LOOKUP_ENTITY, limit=100
    )


def entity_metrics_by_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign and channel metrics of one month of event dates."""
    return metrics.entity_metrics_between(
        stored_table(spark, tables_dir), RANGE_FIRST_DATE, RANGE_LAST_DATE
    )


def top_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 biggest spenders by campaign and channel, ranked."""
    return metrics.top_entities(stored_table(spark, tables_dir))


def top_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The channel with the highest total spend."""
    return metrics.top_source(stored_table(spark, tables_dir))


def summary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row overview of the processed dataset."""
    return metrics.summary_metrics(stored_table(spark, tables_dir))


def summary_metrics_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The overview with approximate distinct counts."""
    return metrics.summary_metrics_approx(stored_table(spark, tables_dir))


def serve_entity_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers to every logged entity-metrics request."""
    return metrics.serve_requests(
        read_table(spark, tables_dir, "query_requests"), stored_table(spark, tables_dir)
    )


def dataset_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the stored dataset violating each of its seven promises."""
    return quality.integrity_check(stored_table(spark, tables_dir))
