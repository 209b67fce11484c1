"""Quarantine (headed CSV) and quality report (JSON) outputs, and their read-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.schema import LOAD_QUARANTINE_COLUMNS, REPORT_COLUMNS, REPORT_SCHEMA
from adledger.sources.dataset import path_exists, remove_own, replace_file, sibling

# CSV options that keep values exactly: no trimming, quotes doubled, null as an empty
# field; an empty string is written as "" and so reads back as empty, not null.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


_EMPTY_MARK = "\u0000"


def write_quarantine(rows: DataFrame, path: str) -> None:
    """Write quarantined lines as headed CSV, replacing the previous quarantine.

    Values holding commas, quotes or line breaks are quoted with quotes doubled;
    edge spaces are kept.  With no rows a header-only file is written.
    """
    text = rows.select(*[F.col(c).cast("string").alias(c) for c in rows.columns])
    text.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def add_to_quarantine(rows: DataFrame, path: str) -> None:
    """Add quarantined lines to those at ``path``; a line that lies there already stays single."""
    spark = rows.sparkSession
    if not path_exists(spark, path):
        write_quarantine(rows, path)
        return
    line = ["batch_id", "line_no"]
    text = rows.select(*[F.col(c).cast("string").alias(c) for c in rows.columns])
    new = text.join(read_quarantine(spark, path).select(*line), line, "left_anti")
    new.select(*rows.columns).write.mode("append").options(**_CSV_OPTIONS).csv(path)


def read_quarantine(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a written quarantine back, every column as text.

    By default it has the known columns that its header names: loads add the raw line.
    """
    if columns is None:
        found = spark.read.options(**_CSV_OPTIONS).csv(path).columns
        columns = [c for c in LOAD_QUARANTINE_COLUMNS if c in found]
    names = columns
    schema = T.StructType([T.StructField(c, T.StringType()) for c in names])
    # The reader would map a quoted empty field to the null text too; read it as a
    # marker instead and turn the marker back into the empty string.
    raw = (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .option("emptyValue", _EMPTY_MARK)
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .csv(path)
    )
    return raw.select(
        *[F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) for c in names]
    )


REPORT_FILE = "report.json"


def write_report(report: DataFrame, path: str) -> None:
    """Write the one-row quality report as a JSON object in the folder ``path``.

    The object is written beside the folder first and takes the place of the previous one in
    a single rename, so a reader or a failed write always finds a whole report.  Null fields
    are written (not dropped) so the object always has every field.
    """
    staging = sibling(path, "staging")
    report.select(*REPORT_COLUMNS).coalesce(1).write.option("ignoreNullFields", "false").json(staging)
    replace_file(report.sparkSession, f"{staging}/part-*", f"{path}/{REPORT_FILE}")
    remove_own(report.sparkSession, staging)


def stage_reports(reports: DataFrame, path: str, key: str) -> None:
    """Write many reports in one job, each as ``<path>/<key>=<value>``, for :func:`add_staged_report`."""
    rows = reports.select(key, *REPORT_COLUMNS)
    rows.write.partitionBy(key).option("ignoreNullFields", "false").json(path)


def add_staged_report(spark: SparkSession, staged: str, path: str) -> None:
    """Move one staged report into the folder ``path``, in place of the previous one."""
    replace_file(spark, f"{staged}/part-*", f"{path}/{REPORT_FILE}")


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a written quality report back with its typed fields."""
    return spark.read.schema(REPORT_SCHEMA).json(f"{path}/{REPORT_FILE}").select(*REPORT_COLUMNS)
