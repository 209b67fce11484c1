"""Insert-only merge of deduplicated events into the processed dataset.

Stored rows always win: an incoming id already stored is dropped whatever its
date or payload, and an unseen id is inserted however late.  The membership
test is an anti join on ``event_id`` over the whole dataset (never narrowed to
the batch's dates), reading only the ``event_id`` column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.functions.timestamps import utc_date
from adledger.schema import EVENT_COLUMNS
from adledger.session import measured, written
from adledger.sources.dataset import append_events, read_dataset, read_dataset_or_empty

COMPARED_FIELDS = [
    "entity_id",
    "source",
    "event_type",
    "country",
    "impressions",
    "clicks",
    "cost",
    "event_timestamp",
]


def new_events(winners: DataFrame, stored: DataFrame) -> DataFrame:
    """Winners whose ``event_id`` does not occur anywhere in ``stored``.

    The stored ids are first reduced to the batch's, so a small batch never makes
    the history move.
    """
    winners = measured(winners)
    known = stored.select("event_id").join(winners.select("event_id"), "event_id", "left_semi")
    return winners.join(known, "event_id", "left_anti")


def incremental_merge(spark: SparkSession, path: str, winners: DataFrame) -> DataFrame:
    """Append the winners that are new to the dataset at ``path``, and return all of it.

    ``inserted`` tells the new rows from those that were stored before.
    """
    fresh = new_events(winners, read_dataset_or_empty(spark, path))
    fresh = written(fresh.select(*EVENT_COLUMNS), "inserted-events")
    append_events(fresh, path)
    added = fresh.select("event_id", F.lit(True).alias("inserted"))
    return read_dataset(spark, path).join(added, "event_id", "left").fillna(False, ["inserted"])


def _differs(name: str) -> Column:
    incoming, kept = F.col(f"in.{name}"), F.col(f"st.{name}")
    return F.when(~incoming.eqNullSafe(kept), F.lit(name))


def stored_conflicts(winners: DataFrame, stored: DataFrame) -> DataFrame:
    """Winners whose id is already stored, with the fields that differ from the stored row.

    ``winners`` are typed processed rows carrying ``batch_id`` and ``line_no``.
    """
    winners = measured(winners)
    held = stored.select("event_id", *COMPARED_FIELDS).join(
        winners.select("event_id"), "event_id", "left_semi"
    )
    joined = winners.alias("in").join(held.alias("st"), "event_id")
    differing = F.filter(
        F.array(*[_differs(name) for name in COMPARED_FIELDS]), lambda x: x.isNotNull()
    )
    return joined.select(
        "event_id",
        F.col("in.batch_id").alias("batch_id"),
        F.col("in.line_no").alias("line_no"),
        differing.alias("differing"),
    )


def late_inserts(inserted: DataFrame, batches: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per landed file: events it inserts, how many are late, and the largest lag.

    An event is late when its UTC event date lies more than ``late_after_days``
    days before the UTC date its file was received.  ``inserted`` carries the
    winning line's ``batch_id``.
    """

    received = utc_date(F.col("received_at")).alias("_received")
    files = batches.select("batch_id", "exporter", received)
    lag = F.datediff(F.col("_received"), F.col("event_date"))
    return (
        inserted.join(files, "batch_id")
        .groupBy("batch_id", "exporter")
        .agg(
            F.count(F.lit(1)).alias("inserted"),
            F.count_if(lag > late_after_days).alias("late"),
            F.max(lag).cast("int").alias("max_lag_days"),
        )
    )


def partitions_touched(inserted: DataFrame, stored: DataFrame) -> DataFrame:
    """Dates receiving inserted events, with rows inserted and rows already stored."""
    added = inserted.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows_inserted"))
    before = stored.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows_before"))
    return added.join(before, "event_date", "left").select(
        "event_date",
        "rows_inserted",
        F.coalesce(F.col("rows_before"), F.lit(0)).cast("bigint").alias("rows_before"),
    )
