"""Landed exporter files as a table of lines.

Files land in two forms, both described by the ``batches`` table (one row per
received file): ``fields`` files whose lines arrive already split into text
fields (``raw_events``), and ``lines`` files that arrive as raw CSV text
(``export_lines``, parsed by :mod:`adledger.sources.csv_text`).  Both readers
return the same *landed line* shape:

``batch_id, line_no, received_at, <ten text fields>, malformed, line``

``received_at, batch_id, line_no`` is the arrival order that decides which
duplicate line wins.  Whole rows loaded twice (same ``batch_id, line_no``) are
one line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.operators.contract import accepted_batches
from adledger.schema import LANDED_FIELDS
from adledger.session import spread_if_narrow

LINE_COLUMNS = ["batch_id", "line_no", "received_at"] + LANDED_FIELDS + ["malformed", "line"]
ARRIVAL_ORDER = ["received_at", "batch_id", "line_no"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def field_lines(raw_events: DataFrame, batches: DataFrame, drop_copies: bool = True) -> DataFrame:
    """Landed lines of ``fields`` files that pass the column contract.

    With ``drop_copies`` rows sharing (batch_id, line_no), identical copies of
    one line, are reduced to one.  A load passes False: it counts distinct line
    keys and dedups its few rejected lines itself, so the wide rows are
    shuffled once (by event id) instead of twice.
    """
    accepted = accepted_batches(batches, "fields").select("batch_id", "received_at")
    if not drop_copies:
        raw_events = spread_if_narrow(raw_events)
    lines = raw_events.join(accepted, "batch_id")
    if drop_copies:
        # An aggregate on the line key with map-side combining (a much-copied line
        # costs one row per map task) that keeps column pruning: a query reading
        # three fields shuffles three fields.
        lines = lines.dropDuplicates(["batch_id", "line_no"])
    return lines.select(
        "batch_id",
        "line_no",
        "received_at",
        *LANDED_FIELDS,
        F.lit(False).alias("malformed"),
        F.lit(None).cast("string").alias("line"),
    )
