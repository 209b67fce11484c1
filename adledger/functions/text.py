"""Null tokens and blank tests for landed text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values exporters write for "no value"; a field equal to one of them is null.
NULL_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#NA",
]

# Only Unicode white space (tabs, NBSP, ideographic space, ...) from start to end.
_BLANK = r"(?U)^\s*$"


def null_if_token(col: Column) -> Column:
    """The field as text, or null when it is null or exactly a null token."""
    return F.when(~col.isin(NULL_TOKENS), col)


def has_no_text(col: Column) -> Column:
    """True when the field is null or only white space; ``NA`` is text here."""
    return col.isNull() | col.rlike(_BLANK)


def is_blank(col: Column) -> Column:
    """True when the field is null, a null token, or only white space."""
    text = null_if_token(col)
    return text.isNull() | text.rlike(_BLANK)
