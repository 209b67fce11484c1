"""Parsing of the landed measure text into typed numbers.

A number is optional outer spaces, an optional sign, digits with an optional
point and fraction (or a point and fraction), and an optional exponent.  Text
such as ``1,200``, ``inf``, ``NaN`` or ``€4.20`` is not a number.

The functions work on *number text*: the stripped field when it has the number
form, else null (see :func:`number_text`).  Computing that once per field and
reusing it keeps each regular expression to one evaluation per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adledger.functions.text import null_if_token

NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"

# Wide enough for any 64-bit count with room for a fraction to test wholeness.
_EXACT = "decimal(38,18)"
_LONG_MIN = -9223372036854775808
_LONG_MAX = 9223372036854775807


def is_number(col: Column) -> Column:
    """True when the field (after null tokens) has the number form; null if null."""
    return null_if_token(col).rlike(NUMBER_PATTERN)


# The white space the number pattern allows around a number.
_OUTER_SPACE = " \t\n\r\f\u000b"


def number_text(col: Column) -> Column:
    """The field without outer spaces when it has the number form, else null."""
    return F.when(is_number(col), F.btrim(col, F.lit(_OUTER_SPACE)))


def _is_whole(text: Column) -> Column:
    """Whether number text has no digit but zero after its point, however small it is."""
    mantissa = F.regexp_extract(text, r"^[+-]?([0-9.]*)", 1)
    exponent = F.regexp_extract(text, r"[eE]([+-]?[0-9]+)$", 1).try_cast("double")
    digits = F.replace(mantissa, F.lit("."), F.lit(""))
    decimals = F.length(digits) - F.length(F.substring_index(mantissa, ".", 1))
    zeros = F.length(digits) - F.length(F.rtrim(digits, F.lit("0")))
    return (zeros == F.length(digits)) | (
        decimals - F.coalesce(exponent, F.lit(0.0)) - zeros <= 0
    )


def count_from_text(text: Column) -> Column:
    """Number text as bigint when it is whole and fits 64 bits, else null.

    Plain integers take the bigint parse; only forms such as ``1e3`` or
    ``120.0`` go through the exact decimal parse.
    """
    exact = text.try_cast(_EXACT)
    whole = _is_whole(text) & exact.between(_LONG_MIN, _LONG_MAX)
    return F.coalesce(text.try_cast("bigint"), F.when(whole, exact.cast("bigint")))


def cost_from_text(text: Column) -> Column:
    """Number text as a finite double, else null."""
    value = text.try_cast("double")
    return F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value)


def greater_from_text(left: Column, right: Column) -> Column:
    """True when both are number text and ``left`` is larger.

    Plain integers compare as bigint; other number text compares exactly as
    decimals, or as doubles beyond 38 digits.
    """
    whole = left.try_cast("bigint") > right.try_cast("bigint")
    approx = left.try_cast("double") > right.try_cast("double")
    a, b = left.try_cast(_EXACT), right.try_cast(_EXACT)
    # Values that differ beyond the decimal's last place still differ as doubles.
    exact = F.when(a == b, approx).otherwise(a > b)
    return F.coalesce(whole, exact, approx, F.lit(False))


def count_value(col: Column) -> Column:
    """The count as bigint when the field is a whole number within 64 bits, else null."""
    return count_from_text(number_text(col))


def cost_value(col: Column) -> Column:
    """The spend as a finite double when the field is a number, else null."""
    return cost_from_text(number_text(col))


def number_greater(left: Column, right: Column) -> Column:
    """True when both fields are numbers and ``left`` is the larger value."""
    return greater_from_text(number_text(left), number_text(right))
