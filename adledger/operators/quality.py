"""The data-quality report of a load and the dataset integrity check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger.functions.money import cents, cost_sum
from adledger.functions.rates import safe_ratio
from adledger.functions.text import has_no_text
from adledger.functions.timestamps import utc_date, utc_iso_text
from adledger.schema import REPORT_COLUMNS


def stored_ids(winners: DataFrame, stored: DataFrame) -> DataFrame:
    """The ids of ``winners`` that are already in the dataset.

    Only ``event_id`` of the dataset is read, and reduced to the batch's ids.  ``winners``
    should be cached and filled: Spark then knows the bytes of its ids, and probes the
    stored ids where they lie when those are few.
    """
    return stored.select("event_id").join(winners.select("event_id"), "event_id", "left_semi")


def flag_stored(winners: DataFrame, known: DataFrame) -> DataFrame:
    """Winners with ``_stored`` true when their id is among the ``known`` ones, else null."""
    return winners.join(known.withColumn("_stored", F.lit(True)), "event_id", "left")


def load_counts(tagged: DataFrame, flagged: DataFrame, stored: DataFrame) -> DataFrame:
    """Every count and total of a load's report, computed in one Spark job.

    ``tagged`` are the load's landed lines (copies of a line count once),
    ``flagged`` its
    deduplicated valid events marked by :func:`flag_stored`, and ``stored`` the
    dataset before the load.  The three inputs are unioned into one narrow
    stream of small rows and reduced by a single global aggregate, so the stored
    dataset's measures are scanned once and the batch once.
    """
    # Copies of a line collapse on the narrow line key, not on the wide row.
    distinct_lines = tagged.select(
        "batch_id", "line_no", (F.col("rejection_reason") == "").alias("_valid")
    ).dropDuplicates(["batch_id", "line_no"])
    lines = distinct_lines.select(
        F.lit("line").alias("_kind"),
        F.col("_valid"),
        F.lit(False).alias("_new"),
        *[F.lit(None).cast(t).alias(c) for c, t in _MEASURES],
    )
    events = flagged.select(
        F.lit("winner").alias("_kind"),
        F.lit(None).cast("boolean").alias("_valid"),
        F.col("_stored").isNull().alias("_new"),
        *[F.col(c) for c, _ in _MEASURES],
    )
    existing = stored.select(
        F.lit("stored").alias("_kind"),
        F.lit(None).cast("boolean").alias("_valid"),
        F.lit(False).alias("_new"),
        *[F.col(c) for c, _ in _MEASURES],
    )
    rows = lines.unionByName(events).unionByName(existing)
    kept = (F.col("_kind") == "stored") | F.col("_new")
    return rows.agg(
        F.count_if(F.col("_kind") == "line").alias("records_read"),
        F.count_if(F.col("_valid")).alias("records_valid"),
        F.count_if(~F.col("_valid")).alias("records_invalid"),
        F.count_if(F.col("_kind") == "winner").alias("records_after_deduplication"),
        F.count_if(F.col("_kind") == "stored").alias("records_existing"),
        F.count_if(F.col("_new")).alias("records_inserted"),
        # A count total beyond 64 bits is null; a cost total beyond exact decimals is a
        # sum of doubles.  Neither stops a load.
        _count_total(F.when(kept, F.col("impressions"))).alias("total_impressions"),
        _count_total(F.when(kept, F.col("clicks"))).alias("total_clicks"),
        F.coalesce(
            cents(cost_sum(F.when(kept, F.col("cost")))),
            F.sum(F.when(kept, F.col("cost"))),
            F.lit(0.0),
        ).alias("total_cost"),
        F.min(F.when(kept, F.col("event_timestamp"))).alias("_min_ts"),
        F.max(F.when(kept, F.col("event_timestamp"))).alias("_max_ts"),
    )


def _count_total(values: Column) -> Column:
    return F.when(F.count(values) == 0, F.lit(0).cast("bigint")).otherwise(F.try_sum(values))


_MEASURES = [
    ("impressions", "bigint"),
    ("clicks", "bigint"),
    ("cost", "double"),
    ("event_timestamp", "timestamp"),
]


def report_from_counts(counts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 14-field report row from :func:`load_counts` output, after ``keep`` columns."""
    return counts.select(
        *keep,
        "records_read",
        "records_valid",
        "records_invalid",
        "records_after_deduplication",
        (F.col("records_valid") - F.col("records_after_deduplication")).alias("duplicates_removed"),
        "records_existing",
        "records_inserted",
        (F.col("records_existing") + F.col("records_inserted")).alias("records_written"),
        "total_impressions",
        "total_clicks",
        "total_cost",
        utc_iso_text(F.col("_min_ts")).alias("min_event_timestamp"),
        utc_iso_text(F.col("_max_ts")).alias("max_event_timestamp"),
        utc_iso_text(F.current_timestamp()).alias("generated_at"),
    ).select(*keep, *REPORT_COLUMNS)


INTEGRITY_CHECKS = [
    "duplicate event_id",
    "blank event_id",
    "negative measure",
    "clicks greater than impressions",
    "event_date mismatch",
    "ctr mismatch",
    "cpc mismatch",
]

_RELATIVE_TOLERANCE = 1e-9


def _mismatch(actual, expected):
    """True when ``actual`` is off ``expected`` by more than the relative tolerance."""
    return F.coalesce(
        F.abs(actual - expected) > F.lit(_RELATIVE_TOLERANCE) * F.abs(expected), F.lit(True)
    )


def integrity_check(events: DataFrame) -> DataFrame:
    """Rows violating each promise of the processed dataset; seven rows, zeros included.

    One shuffle on ``event_id`` (with map-side partial counts) finds repeated
    ids; the per-row checks ride along in the same aggregate.
    """
    imp, clk, cost = F.col("impressions"), F.col("clicks"), F.col("cost")
    ctr, cpc = F.col("ctr"), F.col("cpc")
    date, ts = F.col("event_date"), F.col("event_timestamp")

    def failing(condition, *used):
        return F.coalesce(condition, F.lit(True)) | F.greatest(*[c.isNull() for c in used])

    row_checks = [
        has_no_text(F.col("event_id")),
        failing((imp < 0) | (clk < 0) | (cost < 0), imp, clk, cost),
        failing(clk > imp, clk, imp),
        failing(date != utc_date(ts), date, ts),
        failing(_mismatch(ctr, safe_ratio(clk, imp)), ctr, clk, imp),
        failing(_mismatch(cpc, safe_ratio(cost, clk)), cpc, cost, clk),
    ]
    per_id = events.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(check).alias(f"c{i}") for i, check in enumerate(row_checks)],
    )
    duplicate = F.when(
        (F.col("_rows") > 1) | F.col("event_id").isNull(), F.col("_rows")
    ).otherwise(F.lit(0))
    totals = per_id.agg(
        F.coalesce(F.sum(duplicate), F.lit(0)).cast("bigint").alias("d"),
        *[
            F.coalesce(F.sum(f"c{i}"), F.lit(0)).cast("bigint").alias(f"c{i}")
            for i in range(len(row_checks))
        ],
    )
    columns = ["d"] + [f"c{i}" for i in range(len(row_checks))]
    stack = ", ".join(f"'{name}', {col}" for name, col in zip(INTEGRITY_CHECKS, columns))
    return totals.select(
        F.expr(f"stack({len(INTEGRITY_CHECKS)}, {stack}) as (check, failing_rows)")
    )
