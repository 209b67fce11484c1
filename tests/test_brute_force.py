"""Spark parsers against plain-Python versions over every value in the tables."""

import csv
import datetime as dt
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from adledger.plans import table_queries as tq
from adledger.schema import LANDED_FIELDS

TOKENS = {"", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>", "#N/A", "#NA"}


def _python_csv_scan(path):
    rows = pq.read_table(path).to_pylist()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["batch_id"], []).append(r)
    out = {}
    for batch_id, lines in by_file.items():
        lines.sort(key=lambda r: r["line_no"])
        header_line = lines[0]["line"]
        header_line = header_line[:-1] if header_line.endswith("\r") else header_line
        header = next(csv.reader([header_line.lstrip("﻿")]))
        for r in lines[1:]:
            text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
            if not text.strip():
                continue
            fields = next(csv.reader([text]))
            bound = []
            for name in LANDED_FIELDS:
                pos = header.index(name) if name in header else -1
                value = fields[pos] if 0 <= pos < len(fields) else None
                bound.append(None if value in TOKENS else value)
            out[(batch_id, r["line_no"])] = tuple(bound) + (len(fields) != len(header),)
    return out


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_csv_scan_matches_python_csv(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    expected = _python_csv_scan(f"{folder}/export_lines.parquet")
    got = {
        (r["batch_id"], r["line_no"]): tuple(r[c] for c in LANDED_FIELDS) + (r["malformed"],)
        for r in tq.csv_scan(spark, folder).collect()
    }
    assert got == expected


ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::([0-5]\d)(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?)?")
YEAR_FIRST = re.compile(r"(\d{4})/(\d{2})/(\d{2})(?: (\d{2}):(\d{2})(?::([0-5]\d))?)?")
YEAR_LAST = re.compile(r"(\d{2})/(\d{2})/(\d{4})(?: (\d{2}):(\d{2})(?::([0-5]\d))?)?")


def _python_time(text):
    if text is None or text in TOKENS:
        return None
    s = text.strip(" \t\n\r\f\v")
    zone = None
    fraction = "0"
    if m := ISO.fullmatch(s):
        y, mo, d, h, mi, sec, frac, zone = m.groups()
        fraction = frac or "0"
    elif m := YEAR_FIRST.fullmatch(s):
        y, mo, d, h, mi, sec = m.groups()
    elif m := YEAR_LAST.fullmatch(s):
        a, b, y, h, mi, sec = m.groups()
        mo, d = (b, a) if int(a) > 12 else (a, b)
    else:
        return None
    try:
        local = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(sec or 0),
                            int(fraction.ljust(6, "0")))
    except ValueError:
        return None
    if zone and zone != "Z":
        hours, minutes = int(zone[1:3]), int(zone[4:6])
        if hours > 18 or minutes >= 60:
            return None
        offset = dt.timedelta(hours=hours, minutes=minutes)
        local = local - offset if zone[0] == "+" else local + offset
    return local


def test_event_times_match_python(spark, data_root):
    folder = f"{data_root}/odd"
    texts = sorted({r["event_timestamp"] for r in pq.read_table(f"{folder}/raw_events.parquet").to_pylist()},
                   key=lambda t: (t is None, t or ""))
    from pyspark.sql import functions as F

    from adledger.functions.timestamps import parse_event_time

    df = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", F.unix_micros(parse_event_time(F.col("t"))).alias("m")
    )
    epoch = dt.datetime(1970, 1, 1)
    for row in df.collect():
        want = _python_time(row["t"])
        want_micros = None if want is None else (want - epoch) // dt.timedelta(microseconds=1)
        assert row["m"] == want_micros, row["t"]


NUMBER = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*")


def _python_count(text):
    from decimal import Decimal

    if text is None or text in TOKENS or not NUMBER.fullmatch(text):
        return None
    value = Decimal(text.strip())
    if value != value.to_integral_value() or not -(2**63) <= value <= 2**63 - 1:
        return None
    return int(value)


def _python_cost(text):
    import math

    if text is None or text in TOKENS or not NUMBER.fullmatch(text):
        return None
    value = float(text.strip())
    return value if math.isfinite(value) else None


def test_measures_match_python(spark, data_root):
    from pyspark.sql import functions as F

    from adledger.functions.numbers import cost_value, count_value

    rows = pq.read_table(f"{data_root}/odd/raw_events.parquet").to_pylist()
    texts = sorted({r[c] for r in rows for c in ("impressions", "clicks", "cost")}, key=lambda t: (t is None, t or ""))
    texts += ["1e3", "120.0", " 15 ", "9223372036854775807", "9223372036854775808", "-0", ".5", "5.", "1E400"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", count_value(F.col("t")).alias("n"), cost_value(F.col("t")).alias("c")
    )
    for row in df.collect():
        assert row["n"] == _python_count(row["t"]), row["t"]
        assert row["c"] == _python_cost(row["t"]), row["t"]
