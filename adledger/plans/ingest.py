"""The idempotent batch load: landed lines to quarantine, dataset and report.

Steps, in output order:

1. tag every distinct landed line with the rules it breaks;
2. write the quarantine (rejected lines with reasons), replacing the previous one;
3. keep the first valid line per ``event_id`` in arrival order;
4. count everything the report needs in one job, before anything is appended
   (a write refreshes cached reads of the dataset path);
5. refuse to leave an empty dataset (``No valid events to write``);
6. append only events whose id is not stored anywhere in the dataset;
7. write the quality report.

A stopped run can simply be started again: ids appended before the stop are
stored now, so the rerun inserts exactly the rest, and stored rows never change.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.operators.dedup import first_valid
from adledger.operators.quality import flag_stored, load_counts, report_from_counts, stored_ids
from adledger.operators.events import processed_events
from adledger.operators.validation import quarantine_rows, tag_lines, valid_lines
from adledger.plans.retention import Retention
from adledger.schema import EVENT_COLUMNS, LOAD_QUARANTINE_COLUMNS, MEASURES, REPORT_SCHEMA, NoValidEventsError
from adledger.session import cached, measured, setting
from adledger.sources.dataset import (
    path_exists,
    append_events,
    has_data_files,
    read_dataset,
    read_dataset_or_empty,
    replace_dataset,
)
from adledger.sources.sinks import add_to_quarantine, write_quarantine, write_report


# Loads with at most this many ids look them up in the dataset's id filters; larger ones scan
# the id column, since they would find something in nearly every file.
FEW_IDS = 20_000
# The scan tests a list of values by a chain as deep as the list is long, and a chain of some
# thousand links overflows a task's stack.
VALUES_PER_LIST = 250


def is_among(column: Column, values: list) -> Column:
    """Whether ``column`` is one of ``values``, as a balanced tree of short lists."""
    tests = [
        column.isin(values[at : at + VALUES_PER_LIST]) for at in range(0, len(values), VALUES_PER_LIST)
    ] or [F.lit(False)]
    while len(tests) > 1:
        pairs = zip(tests[::2], tests[1::2])
        tests = [a | b for a, b in pairs] + tests[len(tests) // 2 * 2 :]
    return tests[0]


@dataclass(frozen=True)
class LoadPaths:
    """Where a load writes: the dataset, the quarantine CSV and the JSON report."""

    dataset: str
    quarantine: str
    report: str
    # Where inserted events are recorded once more, for readers that follow them live.
    inserted: str | None = None
    # Whether rejected lines join the quarantine that is there, instead of replacing it.
    add_to_quarantine: bool = False


@dataclass
class LoadRun:
    """A prepared load: tagged lines and winners, cached for the steps that reuse them.

    Winners are persisted because the stored-id test counts them before joining.  Of that
    test only the ids found (``known``) are kept, not the winners once more.
    """

    spark: SparkSession
    paths: LoadPaths
    tagged: DataFrame
    winners: DataFrame
    flagged: DataFrame | None = None
    known: DataFrame | None = None
    retention: Retention | None = None

    def write_quarantine(self) -> None:
        lines = self.retention.quarantinable(self.tagged) if self.retention else self.tagged
        rows = quarantine_rows(lines, LOAD_QUARANTINE_COLUMNS)
        write = add_to_quarantine if self.paths.add_to_quarantine else write_quarantine
        write(rows, self.paths.quarantine)

    def stored(self, all_columns: bool = False) -> DataFrame:
        """The dataset as it stands now (empty before a first load)."""
        return read_dataset_or_empty(self.spark, self.paths.dataset, all_columns)

    def _flagged(self) -> DataFrame:
        # Winners beside the stored ids among them; counts and the append share those ids.
        if self.flagged is None:
            if has_data_files(self.spark, self.paths.dataset):
                # Counting fills the cache, so the join is planned by its bytes.
                few = self.winners.count() <= FEW_IDS
                self.known = self._looked_up() if few else measured(stored_ids(self.winners, self.stored()))
                self.flagged = flag_stored(self.winners, self.known)
            else:
                # A first load: nothing is stored, so no id can match.
                self.flagged = self.winners.withColumn("_stored", F.lit(None).cast("boolean"))
        return self.flagged

    def _looked_up(self) -> DataFrame:
        # The ids go into the scan, which passes over row groups whose filters lack them all.
        ids = [row.event_id for row in self.winners.select("event_id").collect()]
        with setting(self.spark, "spark.sql.parquet.pushdown.inFilterThreshold", FEW_IDS):
            held = self.stored().filter(is_among(F.col("event_id"), ids))
            return measured(stored_ids(self.winners, held))

    def counts(self) -> dict:
        """The report's counts over the dataset as it stands now (one job)."""
        row = load_counts(self.tagged, self._flagged(), self.stored()).collect()[0]
        return row.asDict()

    def inserted_events(self, *keep: str) -> DataFrame:
        """Winners whose id is not stored yet, as processed dataset rows after ``keep`` columns."""
        fresh = self._flagged().filter(F.col("_stored").isNull())
        return fresh.select(*keep, *EVENT_COLUMNS)

    def record_inserted(self) -> None:
        """Write the new events to the record, unless an interrupted attempt has done so."""
        if self.paths.inserted and not path_exists(self.spark, f"{self.paths.inserted}/_SUCCESS"):
            self.inserted_events().write.mode("overwrite").parquet(self.paths.inserted)

    def append(self) -> None:
        append_events(self.inserted_events(), self.paths.dataset)

    def report(self, counts: dict) -> DataFrame:
        counts_frame = self.spark.createDataFrame([counts], _COUNTS_SCHEMA)
        return report_from_counts(counts_frame)

    def release(self) -> None:
        self.winners.unpersist()
        self.tagged.unpersist()
        if self.known is not None:
            self.known.unpersist()


_COUNTS_SCHEMA = (
    "records_read bigint, records_valid bigint, records_invalid bigint, "
    "records_after_deduplication bigint, records_existing bigint, records_inserted bigint, "
    "total_impressions bigint, total_clicks bigint, total_cost double, "
    "_min_ts timestamp, _max_ts timestamp"
)


def _lines_to_keep(tagged: DataFrame) -> DataFrame:
    """Tagged lines as a load caches them.

    The landed text of parsed fields, and of the whole line, goes to the quarantine only, so
    valid lines are kept without it.
    """
    rejected = F.col("rejection_reason") != ""
    texts = [*MEASURES, "event_timestamp", "line"]
    return tagged.drop("malformed", "clicks_over").withColumns(
        {name: F.when(rejected, F.col(name)) for name in texts if name in tagged.columns}
    )


def prepare_load(
    spark: SparkSession, lines: DataFrame, paths: LoadPaths, retention: Retention | None = None
) -> LoadRun:
    """Tag the landed lines and define the winners; the tagged lines are cached for the load."""
    tagged = measured(_lines_to_keep(tag_lines(lines)))
    winners = processed_events(first_valid(valid_lines(tagged)), keep=("batch_id", "line_no"))
    if retention:
        winners = retention.insertable(winners)
    return LoadRun(spark, paths, tagged, cached(winners), retention=retention)


def finish_load(run: LoadRun, allow_empty: bool = False, mode: str = "append") -> dict:
    """Quarantine, counts, the empty-dataset check, dataset write and report of a prepared load.

    ``mode="append"`` adds only the new events; ``mode="replace"`` rewrites the
    whole merged dataset beside the old one and swaps it in (see
    :func:`adledger.sources.dataset.replace_dataset`).
    """
    if mode not in ("append", "replace"):
        raise ValueError(f"mode must be 'append' or 'replace', got {mode!r}")
    try:
        run.write_quarantine()
        counts = run.counts()
        empty = counts["records_existing"] + counts["records_inserted"] == 0
        if empty and not allow_empty:
            raise NoValidEventsError()
        if mode == "replace" and not empty:
            merged = run.stored(all_columns=True).unionByName(
                run.inserted_events(), allowMissingColumns=True
            )
            run.record_inserted()
            replace_dataset(run.spark, merged, run.paths.dataset)
        elif counts["records_inserted"] > 0:
            run.record_inserted()
            run.append()
        report = run.report(counts).collect()[0].asDict()
        write_report(report_frame(run.spark, report), run.paths.report)
        return report
    finally:
        run.release()


def run_load(
    spark: SparkSession,
    lines: DataFrame,
    paths: LoadPaths,
    allow_empty: bool = False,
    mode: str = "append",
    retention: Retention | None = None,
) -> dict:
    """Run one complete load of ``lines`` and return its quality report as a dict.

    With a ``retention``, expired events stay out (see :mod:`adledger.plans.retention`).

    An empty merged dataset fails with ``No valid events to write`` unless
    ``allow_empty`` (a replay may start with files that carry no valid line).
    """
    return finish_load(prepare_load(spark, lines, paths, retention), allow_empty, mode)


def ingest(spark: SparkSession, lines: DataFrame, paths: LoadPaths) -> DataFrame:
    """Load ``lines`` into the dataset and return the merged dataset read back from disk."""
    run_load(spark, lines, paths)
    return read_dataset(spark, paths.dataset)


def report_frame(spark: SparkSession, report: dict) -> DataFrame:
    """A report dict as a one-row DataFrame with the report schema."""
    return spark.createDataFrame([report], REPORT_SCHEMA)
