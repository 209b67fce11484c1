"""Ratios that are 0.0 on a zero denominator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; 0.0 when the denominator is 0 or null."""
    return F.coalesce(
        F.try_divide(numerator.cast("double"), denominator.cast("double")),
        F.lit(0.0),
    )
