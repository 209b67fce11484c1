"""Column expressions shared by the validation, typing and metric steps.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it runs inside whole-stage code generation on the executors.
"""

from adledger.functions.money import cents, exact_cost
from adledger.functions.numbers import (
    cost_value,
    count_value,
    is_number,
    number_greater,
)
from adledger.functions.rates import safe_ratio
from adledger.functions.text import is_blank, null_if_token
from adledger.functions.timestamps import parse_event_time, utc_date, utc_iso_text, with_event_time

__all__ = [
    "cents",
    "cost_value",
    "count_value",
    "exact_cost",
    "is_blank",
    "is_number",
    "null_if_token",
    "number_greater",
    "parse_event_time",
    "safe_ratio",
    "utc_date",
    "utc_iso_text",
    "with_event_time",
]
