"""Datasets written by pandas, taken over.  All rows are made up."""

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from adledger.schema import EVENT_COLUMNS, EVENT_SCHEMA, DataNotReadyError
from adledger.sources.takeover import take_over_dataset

DAY = pd.Timestamp("2025-01-02T03:04:05.123456789", tz="UTC")


def _write(root, date, **columns):
    rows = len(columns["event_id"])
    known = {"entity_id": ["e"] * rows, "source": [None] * rows, "event_type": [""] * rows,
             "country": [" AT "] * rows, "impressions": [4] * rows, "clicks": [2] * rows,
             "cost": [1.5] * rows, "event_timestamp": [DAY] * rows, "ctr": [0.5] * rows, "cpc": [0.75] * rows}
    os.makedirs(f"{root}/event_date={date}")
    made = known | columns
    made["event_timestamp"] = pa.array(pd.Series(made["event_timestamp"]), pa.timestamp("ns", "UTC"))
    pq.write_table(pa.table(made), f"{root}/event_date={date}/part.parquet")


def test_types_that_differ_by_file(spark, scratch):
    old = f"{scratch}/old"
    _write(old, "2025-01-01", event_id=["001", "1"], event_timestamp=[pd.Timestamp(-1, tz="UTC"), DAY])
    _write(old, "2025-01-02", event_id=["2"], impressions=[4.0], entity_id=[42])
    _write(old, "2025-01-03", event_id=["3", "4"], entity_id=[7.0, None], cost=[3, 4], extra=[1, 2])
    before = {p: os.path.getmtime(p) for p, _, _ in os.walk(old)}
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        taken = take_over_dataset(spark, old, f"{scratch}/new")
        rows = {r.event_id: r for r in taken.selectExpr("*", "unix_micros(event_timestamp) micros").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert taken.select(*EVENT_COLUMNS).schema == EVENT_SCHEMA
    assert {i: r.entity_id for i, r in rows.items()} == {"001": "e", "1": "e", "2": "42", "3": "7", "4": None}
    assert (rows["001"].micros, rows["2"].micros) == (-1, DAY.value // 1000)
    assert (rows["2"].impressions, rows["3"].cost, rows["3"].extra, rows["1"].extra) == (4, 3.0, 1, None)
    assert (rows["1"].country, rows["1"].event_type, rows["1"].source) == (" AT ", "", None)
    assert {r.event_date for r in rows.values()} == {dt.date(2025, 1, d) for d in (1, 2, 3)}
    assert before == {p: os.path.getmtime(p) for p, _, _ in os.walk(old)}


def test_nothing_to_take_over(spark, scratch):
    with pytest.raises(DataNotReadyError):
        take_over_dataset(spark, f"{scratch}/none", f"{scratch}/new")
