"""Row rules, the valid/quarantine split and whole-file strict validation.

Every rule is a column expression over the landed text, so tagging a line is a
narrow projection: no shuffle, no Python, evaluated once per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger.functions.numbers import (
    cost_from_text,
    count_from_text,
    greater_from_text,
    number_text,
)
from adledger.functions.rates import safe_ratio
from adledger.functions.text import is_blank
from adledger.functions.timestamps import with_event_time
from adledger.operators.contract import missing_columns, missing_message
from adledger.operators.dedup import first_valid
from adledger.schema import QUARANTINE_COLUMNS

# Quarantine labels, in the order they are joined.
MISSING_ID = "missing event_id"
INVALID_IMPRESSIONS = "invalid impressions"
INVALID_CLICKS = "invalid clicks"
INVALID_COST = "invalid cost"
CLICKS_OVER_IMPRESSIONS = "clicks greater than impressions"
INVALID_TIMESTAMP = "invalid event_timestamp"
MALFORMED_ROW = "malformed row"

# Strict validation messages, in the order files are checked.
STRICT_CHECKS = [
    "event_id must be present",
    "impressions must be numeric",
    "impressions must be >= 0",
    "clicks must be numeric",
    "clicks must be >= 0",
    "cost must be numeric",
    "cost must be >= 0",
    "clicks must be <= impressions",
    "event_timestamp must be parseable",
]

TYPED_COLUMNS = ["impressions_value", "clicks_value", "cost_value", "clicks_over", "event_time"]


def with_typed_values(lines: DataFrame) -> DataFrame:
    """Add the measures and event time parsed from the landed text.

    ``impressions_value``/``clicks_value`` are bigint when the text is a whole
    number within 64 bits, ``cost_value`` a finite double, ``event_time`` a UTC
    timestamp; each is null when its text is not accepted.  ``clicks_over``
    tells whether both counts are numbers and clicks are larger.  Parsing runs
    in stages so each field's text is matched against its pattern once.
    """
    texts = lines.select(
        "*",
        number_text(F.col("impressions")).alias("_imp_text"),
        number_text(F.col("clicks")).alias("_clk_text"),
        number_text(F.col("cost")).alias("_cost_text"),
    )
    typed = texts.select(
        "*",
        count_from_text(F.col("_imp_text")).alias("impressions_value"),
        count_from_text(F.col("_clk_text")).alias("clicks_value"),
        cost_from_text(F.col("_cost_text")).alias("cost_value"),
        greater_from_text(F.col("_clk_text"), F.col("_imp_text")).alias("clicks_over"),
    ).drop("_imp_text", "_clk_text", "_cost_text")
    return with_event_time(typed, "event_timestamp", "event_time")


def _invalid(value: Column) -> Column:
    return value.isNull() | (value < 0)


def reason_labels(typed: DataFrame) -> list[Column]:
    """The label columns of each row rule, null when the rule holds."""
    labels = [
        F.when(is_blank(F.col("event_id")), F.lit(MISSING_ID)),
        F.when(_invalid(F.col("impressions_value")), F.lit(INVALID_IMPRESSIONS)),
        F.when(_invalid(F.col("clicks_value")), F.lit(INVALID_CLICKS)),
        F.when(_invalid(F.col("cost_value")), F.lit(INVALID_COST)),
        F.when(F.col("clicks_over"), F.lit(CLICKS_OVER_IMPRESSIONS)),
        F.when(F.col("event_time").isNull(), F.lit(INVALID_TIMESTAMP)),
    ]
    if "malformed" in typed.columns:
        labels.append(F.when(F.col("malformed"), F.lit(MALFORMED_ROW)))
    return labels


def tag_lines(lines: DataFrame) -> DataFrame:
    """Landed lines with typed values and ``rejection_reason`` ('' when valid).

    The tag projection also records the task's partition id in ``_task``, which
    the valid/rejected splits test.  Being non-deterministic, it stops the
    optimizer from pushing a split filter down through the parsing stages,
    where it would inline every rule into the predicate and evaluate each rule
    twice per line.
    """
    typed = with_typed_values(lines)
    return typed.select(
        "*",
        F.concat_ws("; ", *reason_labels(typed)).alias("rejection_reason"),
        F.spark_partition_id().alias("_task"),
    )


def _tagged_here() -> Column:
    return F.col("_task") >= 0


def valid_lines(tagged: DataFrame) -> DataFrame:
    """Lines breaking no rule."""
    return tagged.filter((F.col("rejection_reason") == "") & _tagged_here()).drop("_task")


def rejected_lines(tagged: DataFrame) -> DataFrame:
    """Lines breaking at least one rule."""
    return tagged.filter((F.col("rejection_reason") != "") & _tagged_here()).drop("_task")


def quarantine_rows(tagged: DataFrame, columns: list[str] = QUARANTINE_COLUMNS) -> DataFrame:
    """Rejected lines with their landed text fields and reasons, one row per line."""
    return rejected_lines(tagged).dropDuplicates(["batch_id", "line_no"]).select(*columns)


def rejection_reason_counts(tagged: DataFrame) -> DataFrame:
    """Quarantined lines per distinct reason text."""
    return (
        rejected_lines(tagged)
        .groupBy("rejection_reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def rejections_by_file(tagged: DataFrame, batches: DataFrame) -> DataFrame:
    """Quarantined lines per landed file, its exporter and reason text.

    Tells operators which exporter sends which kind of bad data.  The per-file
    metadata joins after the aggregate, on a table of one row per file and reason.
    """
    counts = (
        rejected_lines(tagged)
        .groupBy("batch_id", "rejection_reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return counts.join(batches.select("batch_id", "exporter"), "batch_id").select(
        "batch_id", "exporter", "rejection_reason", "lines"
    )


def exporter_quality(tagged: DataFrame, batches: DataFrame, refused: DataFrame) -> DataFrame:
    """Share of rejected and of repeated lines per exporter, over all of its files.

    A valid line repeats when an earlier valid line, of any exporter, has its event id.
    ``refused`` names the files (``batch_id``) that the column contract refuses; their
    lines are not in ``tagged``.  An exporter with only such files has shares of 0.0.
    """
    lines = tagged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("rejection_reason") != "").alias("rejected"),
    )
    firsts = first_valid(valid_lines(tagged)).groupBy("batch_id").agg(F.count("*").alias("firsts"))
    marked = refused.select("batch_id", F.lit(1).alias("refused"))
    files = batches.select("batch_id", "exporter")
    for counted in (marked, lines, firsts):
        files = files.join(counted, "batch_id", "left")
    sums = files.fillna(0).groupBy("exporter").agg(
        F.count("*").alias("files"),
        F.sum("refused").alias("refused_files"),
        F.sum("lines").alias("lines"),
        F.sum("rejected").alias("rejected_lines"),
        F.sum(F.col("lines") - F.col("rejected") - F.col("firsts")).alias("duplicate_lines"),
    )
    return sums.select(
        "*",
        safe_ratio(F.col("rejected_lines"), F.col("lines")).alias("rejected_share"),
        safe_ratio(F.col("duplicate_lines"), F.col("lines")).alias("duplicate_share"),
    )


def _strict_flags(typed: DataFrame) -> list[Column]:
    """One boolean per strict check, in :data:`STRICT_CHECKS` order."""
    imp, clk, cst = F.col("impressions_value"), F.col("clicks_value"), F.col("cost_value")
    return [
        is_blank(F.col("event_id")),
        imp.isNull(),
        imp < 0,
        clk.isNull(),
        clk < 0,
        cst.isNull(),
        cst < 0,
        F.col("clicks_over"),
        F.col("event_time").isNull(),
    ]


def validation_counts(lines: DataFrame) -> DataFrame:
    """Lines failing each strict check; nine rows, zeros included."""
    typed = with_typed_values(lines)
    counts = typed.agg(
        *[
            F.count_if(F.coalesce(flag, F.lit(False))).alias(f"c{i}")
            for i, flag in enumerate(_strict_flags(typed))
        ]
    )
    stack = ", ".join(f"'{msg}', c{i}" for i, msg in enumerate(STRICT_CHECKS))
    return counts.select(
        F.expr(f"stack({len(STRICT_CHECKS)}, {stack}) as (check, failing_lines)")
    )


def validate_events(lines: DataFrame) -> None:
    """Raise ``ValueError`` with the first failing strict check over the whole frame.

    Missing required columns fail first (sorted names), then the checks in
    :data:`STRICT_CHECKS` order.  All checks are counted in one aggregate job;
    repeated ids and an empty frame pass.
    """
    from adledger.schema import REQUIRED_COLUMNS

    missing = sorted(set(REQUIRED_COLUMNS) - set(lines.columns))
    if missing:
        raise ValueError(f"Missing required columns: {missing}")
    typed = with_typed_values(lines)
    row = typed.agg(
        *[
            F.count_if(F.coalesce(flag, F.lit(False))).alias(f"c{i}")
            for i, flag in enumerate(_strict_flags(typed))
        ]
    ).first()
    for i, message in enumerate(STRICT_CHECKS):
        if row[f"c{i}"]:
            raise ValueError(message)


def strict_validation(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """First failing strict check per ``fields`` file, or null when it passes.

    ``lines`` are the file's landed lines (refused files may be absent); the
    contract message of a refused file comes first.
    """
    typed = with_typed_values(lines)
    per_file = typed.groupBy("batch_id").agg(
        *[
            F.max(F.coalesce(flag, F.lit(False))).alias(f"c{i}")
            for i, flag in enumerate(_strict_flags(typed))
        ]
    )
    files = batches.filter(F.col("stored_as") == "fields").select(
        "batch_id", missing_columns(F.col("header")).alias("missing")
    )
    joined = files.join(per_file, "batch_id", "left")
    first_failure = F.coalesce(
        F.when(F.size("missing") > 0, missing_message(F.col("missing"))),
        *[F.when(F.col(f"c{i}"), F.lit(msg)) for i, msg in enumerate(STRICT_CHECKS)],
    )
    return joined.select("batch_id", first_failure.alias("error"))

