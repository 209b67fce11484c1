"""Exact spend arithmetic.

Costs are doubles on disk.  Summing doubles depends on the order rows arrive,
so sums are taken over each value's shortest decimal form and rounded half up
to cents only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,18)"


def exact_cost(col: Column) -> Column:
    """A double cost as the decimal of its shortest text form."""
    return col.cast(MONEY)


def cost_sum(col: Column) -> Column:
    """The exact sum of double costs, or null when a cost or the sum has over 20 digits."""
    exact = col.try_cast(MONEY)
    return F.when(F.count_if(col.isNotNull() & exact.isNull()) == 0, F.try_sum(exact))


def cents(col: Column) -> Column:
    """A decimal sum rounded half up to cents, returned as a double."""
    return F.round(col, 2).cast("double")
