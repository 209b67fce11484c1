"""Keep only events from a date on, also in later loads of the same files.

Expired date folders leave the dataset, and the ids of their events go into a ledger first.  A
load that is given the :class:`Retention` inserts no event of an earlier date and none whose
id is in the ledger, and it quarantines no line of a file received earlier.  Stopping between
the two steps is harmless: running the expiry again only repeats ids.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.functions.timestamps import utc_date
from adledger.sources.dataset import (
    date_folders,
    has_data_files,
    move_dates_aside,
    read_dataset,
)


@dataclass(frozen=True)
class Retention:
    """The first date (UTC) that is kept, and the folder that lists the ids of removed events."""

    keep_from: dt.date
    ledger: str

    def insertable(self, events: DataFrame) -> DataFrame:
        """Events that a load may still insert."""
        kept = events.where(F.col("event_date") >= F.lit(self.keep_from))
        spark = events.sparkSession
        if not has_data_files(spark, self.ledger):
            return kept
        removed = spark.read.schema("event_id string").parquet(self.ledger)
        return kept.join(removed, "event_id", "left_anti")

    def quarantinable(self, lines: DataFrame) -> DataFrame:
        """Landed lines of files received on a kept date, or at an unknown time."""
        received = utc_date(F.col("received_at"))
        return lines.where(received.isNull() | (received >= F.lit(self.keep_from)))


def expire_events(spark: SparkSession, dataset: str, retention: Retention) -> str | None:
    """Take events before the retention date out of the dataset.

    Whole date folders are moved into a folder beside the dataset, which is returned and left
    for the operator to delete; None means that nothing has expired.  Only the folders that
    expire are read.
    """
    expired = [d for d in date_folders(spark, dataset) if d < retention.keep_from.isoformat()]
    if not expired:
        return None
    old = read_dataset(spark, dataset).where(F.col("event_date") < F.lit(retention.keep_from))
    old.select("event_id").write.mode("append").parquet(retention.ledger)
    return move_dates_aside(spark, dataset, expired, "expired")
