"""Event time parsing into UTC instants, and UTC date/text derived from them.

Accepted forms, with optional outer spaces:

* ``yyyy-MM-dd``, optionally followed by ``T`` or a space, ``HH:mm``, optional
  ``:ss`` with up to six fraction digits, then optionally ``Z`` or ``+HH:MM`` /
  ``-HH:MM``;
* ``yyyy/MM/dd`` and ``MM/dd/yyyy``, optionally followed by a space and
  ``HH:mm[:ss]``.  In year-last dates the first number is the month unless it
  is above 12, then it is the day.

Text without an offset is UTC; an offset is converted.  Impossible dates,
time-only text and anything else give null.  Every expression names its zone
explicitly, so results never depend on the session time zone.

Parsing is staged over four projections (strip, classify, take apart, build) so that
each part is computed once per row and reused by reference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger.functions.text import null_if_token

_SEC = r"[0-5]\d"
ISO_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"([T ]\d{2}:\d{2}(:" + _SEC + r"(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?\z"
)
YEAR_FIRST_PATTERN = r"^\d{4}/\d{2}/\d{2}( \d{2}:\d{2}(:" + _SEC + r")?)?\z"
YEAR_LAST_PATTERN = r"^\d{2}/\d{2}/\d{4}( \d{2}:\d{2}(:" + _SEC + r")?)?\z"

ISO, YEAR_FIRST, YEAR_LAST = 1, 2, 3
_MICROS_PER_DAY = 86_400_000_000


def _int(col: Column) -> Column:
    return col.try_cast("int")


_OUTER_SPACE = " \t\n\r\f\u000b"


def time_text(col: Column) -> Column:
    """Event time text without outer spaces; null for null tokens."""
    return F.btrim(null_if_token(col), F.lit(_OUTER_SPACE))


def time_form(s: Column) -> Column:
    """Which accepted form stripped text has: 1 ISO, 2 year-first, 3 year-last, else null."""
    return (
        F.when(s.rlike(ISO_PATTERN), F.lit(ISO))
        .when(s.rlike(YEAR_FIRST_PATTERN), F.lit(YEAR_FIRST))
        .when(s.rlike(YEAR_LAST_PATTERN), F.lit(YEAR_LAST))
    )


def clock_time(s: Column, form: Column) -> Column:
    """Date and time of stripped text ``s`` of accepted ``form``, its offset left aside."""
    year_last = form == YEAR_LAST
    first = _int(F.substring(s, 1, 2))
    second = _int(F.substring(s, 4, 2))
    year = F.when(year_last, _int(F.substring(s, 7, 4))).otherwise(_int(F.substring(s, 1, 4)))
    month = F.when(year_last, F.when(first > 12, second).otherwise(first)).otherwise(
        _int(F.substring(s, 6, 2))
    )
    day = F.when(year_last, F.when(first > 12, first).otherwise(second)).otherwise(
        _int(F.substring(s, 9, 2))
    )
    # The time of day starts right after the 10-character date in every form.
    has_time = F.length(s) > 10
    hour = F.when(has_time, _int(F.substring(s, 12, 2))).otherwise(F.lit(0))
    minute = F.when(has_time, _int(F.substring(s, 15, 2))).otherwise(F.lit(0))
    # Parsing text as a decimal is slow, and few times have a fraction.
    fraction = F.regexp_extract(F.substring(s, 18, 9), r"^\d{2}\.\d{1,6}", 0)
    seconds = (
        F.when(F.substring(s, 17, 1) != ":", F.lit(0).cast("decimal(8,6)"))
        .when(F.substring(s, 20, 1) == ".", fraction.try_cast("decimal(8,6)"))
        .otherwise(_int(F.substring(s, 18, 2)).cast("decimal(8,6)"))
    )
    return F.try_make_timestamp(year, month, day, hour, minute, seconds, F.lit("UTC"))


def zone_text(s: Column, form: Column) -> Column:
    """The offset ``+HH:MM`` that ISO text ends with, empty or null when there is none."""
    has_zone = (F.length(s) > 16) & F.substring(s, -6, 1).isin("+", "-")
    return F.when(form == ISO, F.when(has_zone, F.substring(s, -6, 6)).otherwise(F.lit("")))


def instant(local: Column, zone: Column, form: Column) -> Column:
    """The UTC instant of a clock time and its offset (null when either is impossible)."""
    has_zone = F.length(zone) == 6
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    zone_hours = _int(F.substring(zone, 2, 2))
    zone_minutes = _int(F.substring(zone, 5, 2))
    offset = F.when(has_zone, sign * (zone_hours * 60 + zone_minutes)).otherwise(F.lit(0))
    zone_ok = F.when(has_zone, (zone_hours <= 18) & (zone_minutes < 60)).otherwise(F.lit(True))
    micros = F.unix_micros(local) - offset.cast("bigint") * F.lit(60_000_000)
    return F.when(form.isNotNull() & zone_ok & local.isNotNull(), F.timestamp_micros(micros))


def with_event_time(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add column ``out``: the UTC instant parsed from text column ``text``."""
    staged = df.withColumn("_ts_text", time_text(F.col(text)))
    staged = staged.withColumn("_ts_form", time_form(F.col("_ts_text")))
    parts = F.col("_ts_text"), F.col("_ts_form")
    staged = staged.withColumns({"_ts_local": clock_time(*parts), "_ts_zone": zone_text(*parts)})
    staged = staged.withColumn(out, instant(F.col("_ts_local"), F.col("_ts_zone"), F.col("_ts_form")))
    return staged.drop("_ts_text", "_ts_form", "_ts_local", "_ts_zone")


def parse_event_time(col: Column) -> Column:
    """Single-expression form of :func:`with_event_time` for ad hoc use."""
    s = time_text(col)
    form = time_form(s)
    return instant(clock_time(s, form), zone_text(s, form), form)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    )


def utc_iso_text(ts: Column) -> Column:
    """An instant as ``yyyy-MM-ddTHH:mm:ss+00:00``, with ``.ffffff`` only when non-zero."""
    micros = F.unix_micros(ts)
    of_day = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    secs = F.floor(of_day / 1_000_000)
    fraction = F.pmod(of_day, F.lit(1_000_000))
    clock = F.format_string(
        "%02d:%02d:%02d",
        (secs / 3600).cast("int"),
        F.pmod(F.floor(secs / 60), F.lit(60)).cast("int"),
        F.pmod(secs, F.lit(60)).cast("int"),
    )
    frac_text = F.when(fraction != 0, F.format_string(".%06d", fraction.cast("int"))).otherwise(
        F.lit("")
    )
    return F.when(
        ts.isNotNull(),
        F.concat(utc_date(ts).cast("string"), F.lit("T"), clock, frac_text, F.lit("+00:00")),
    )
