"""Typed processed events from valid landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.functions.rates import safe_ratio
from adledger.functions.text import null_if_token
from adledger.functions.timestamps import utc_date


def processed_events(tagged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Processed dataset rows from tagged lines.

    ``event_id`` stays exact text; dimensions and ``tracking_url`` are as landed
    with null tokens as null; counts are bigint, cost double, the event time a
    UTC instant with its UTC date; ``ctr`` and ``cpc`` are 0.0 on a zero
    denominator.  Columns named in ``keep`` are carried along after them.
    """
    return tagged.select(
        F.col("event_id"),
        null_if_token(F.col("entity_id")).alias("entity_id"),
        null_if_token(F.col("source")).alias("source"),
        null_if_token(F.col("event_type")).alias("event_type"),
        null_if_token(F.col("country")).alias("country"),
        F.col("impressions_value").alias("impressions"),
        F.col("clicks_value").alias("clicks"),
        F.col("cost_value").alias("cost"),
        F.col("event_time").alias("event_timestamp"),
        safe_ratio(F.col("clicks_value"), F.col("impressions_value")).alias("ctr"),
        safe_ratio(F.col("cost_value"), F.col("clicks_value")).alias("cpc"),
        utc_date(F.col("event_time")).alias("event_date"),
        null_if_token(F.col("tracking_url")).alias("tracking_url"),
        *keep,
    )

