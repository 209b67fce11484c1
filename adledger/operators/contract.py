"""The column contract: a landed file must name all nine required columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger.schema import REQUIRED_COLUMNS

_BOM = "\ufeff"


def header_names(header: Column) -> Column:
    """Header names with a byte-order mark removed from the first one."""
    return F.transform(
        header,
        lambda name, i: F.when(i == 0, F.regexp_replace(name, "^" + _BOM, "")).otherwise(name),
    )


def missing_columns(header: Column) -> Column:
    """The required names absent from a header, sorted; exact case and spelling."""
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    return F.array_sort(F.array_except(required, F.coalesce(header_names(header), F.array())))


def missing_message(missing: Column) -> Column:
    """``Missing required columns: ['a', 'b']`` for a list of missing names."""
    quoted = F.transform(missing, lambda name: F.concat(F.lit("'"), name, F.lit("'")))
    return F.concat(
        F.lit("Missing required columns: ["), F.array_join(quoted, ", "), F.lit("]")
    )


def contract_check(batches: DataFrame) -> DataFrame:
    """One row per landed file whose header lacks a required column.

    Columns: ``batch_id``, ``missing_columns`` (sorted) and ``message``.  Such a
    file is refused whole, before any output of a load is written.
    """
    missing = missing_columns(F.col("header"))
    return (
        batches.select("batch_id", missing.alias("missing_columns"))
        .filter(F.size("missing_columns") > 0)
        .select("batch_id", "missing_columns", missing_message(F.col("missing_columns")).alias("message"))
    )


def accepted_batches(batches: DataFrame, stored_as: str) -> DataFrame:
    """Files of one landing form whose header names every required column."""
    return batches.filter(
        (F.col("stored_as") == stored_as) & (F.size(missing_columns(F.col("header"))) == 0)
    )
