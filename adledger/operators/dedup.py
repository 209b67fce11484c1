"""Keep-first deduplication of valid lines by exact ``event_id`` text.

The winner is the earliest valid line in arrival order (file receipt time, file
id, line number); event time plays no part.  The window is partitioned by
``event_id`` and filtered to the first row, which Spark executes with a
per-partition group limit *before* the shuffle, so even an id repeated on a
large share of lines sends at most one row per map task across the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger.sources.landing import ARRIVAL_ORDER

PAYLOAD_FIELDS = [
    "entity_id",
    "source",
    "event_type",
    "country",
    "impressions",
    "clicks",
    "cost",
    "event_timestamp",
]


def first_valid(valid: DataFrame) -> DataFrame:
    """The earliest valid line per ``event_id`` (all columns kept)."""
    first = Window.partitionBy("event_id").orderBy(*ARRIVAL_ORDER)
    return (
        valid.withColumn("_rank", F.row_number().over(first))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def duplicate_conflicts(valid: DataFrame) -> DataFrame:
    """Event ids on two or more valid lines, with competing payloads and the winner.

    ``payloads`` counts distinct combinations of the eight other contract fields
    as landed text (null equal to null).  Both counts are partial aggregates
    combined map-side, so a hot id costs one row per map task in the shuffle.
    """
    payload = F.struct(*[F.col(c) for c in PAYLOAD_FIELDS])
    arrival = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    grouped = valid.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(payload).alias("payloads"),
        F.min(arrival).alias("_first"),
    )
    return grouped.filter(F.col("lines") >= 2).select(
        "event_id",
        "lines",
        "payloads",
        F.col("_first.batch_id").alias("winner_batch_id"),
        F.col("_first.line_no").alias("winner_line_no"),
    )
