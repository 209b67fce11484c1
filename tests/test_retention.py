"""Expired events leave the dataset and stay out of later loads.  All lines are made up."""

import datetime as dt
import os

from adledger.plans import table_queries as tq
from adledger.plans.ingest import LoadPaths, run_load
from adledger.plans.retention import Retention, expire_events
from adledger.sources.dataset import read_dataset
from adledger.sources.sinks import read_quarantine

from helpers import landed


def _line(event_id, date):
    return event_id, "c", "s", "view", "AT", "9", "1", "1", date


def test_later_loads_bring_nothing_back(spark, scratch):
    paths = LoadPaths(f"{scratch}/events", f"{scratch}/quarantine", f"{scratch}/report")
    retention = Retention(dt.date(2025, 3, 10), f"{scratch}/ids")
    early = landed(spark, [_line("old", "2025-03-09"), _line("kept", "2025-03-10"), _line("bad", "x")])
    run_load(spark, early, paths)
    assert os.path.isdir(expire_events(spark, paths.dataset, retention))
    assert expire_events(spark, paths.dataset, retention) is None
    rows = [_line("old", "2025-03-20"), _line("late", "2025-03-01"), _line("new", "2025-03-11"), _line("worse", "x")]
    later = landed(spark, rows, batch_id=2, received=dt.datetime(2025, 3, 10, 1))
    run_load(spark, early.unionByName(later), paths, retention=retention)
    assert {r.event_id for r in read_dataset(spark, paths.dataset).collect()} == {"kept", "new"}
    assert [r.event_id for r in read_quarantine(spark, paths.quarantine).collect()] == ["worse"]


def test_what_is_kept_equals_the_load_without_expiry(spark, data_root):
    tables = f"{data_root}/sf0.001"
    expected = tq.ingest_all_landed(spark, tables).where("event_date >= '2025-04-01'")
    found = tq.expire_old_events(spark, tables)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))
