"""Spend by outcome, restated figures and recovered files on small files.  All lines are made up."""

import datetime as dt
from dataclasses import replace

from adledger.operators.reconciliation import line_outcomes, refused_lines, spend_by_outcome
from adledger.plans.ingest import LoadPaths, run_load
from adledger.schema import REQUIRED_COLUMNS
from adledger.sources.dataset import read_dataset, read_dataset_or_empty

from helpers import RECEIVED, landed

FILES = "batch_id long, exporter string, stored_as string, header array<string>, received_at timestamp"
RAW = "batch_id long, line_no long, cost string"


def _line(event_id, cost="1.5", date="2025-03-01", entity="c"):
    return event_id, entity, "s", "view", "AT", "9", "1", cost, date


def _paths(root):
    return LoadPaths(f"{root}/events", f"{root}/quarantine", f"{root}/report")


def _text_file(spark, header, *lines, batch_id=2):
    rows = [(batch_id, at, line) for at, line in enumerate([",".join(header), *lines])]
    files = [(batch_id, "x", "lines", header, RECEIVED)]
    return (spark.createDataFrame(rows, "batch_id long, line_no long, line string"),
            spark.createDataFrame(files, FILES))


def test_every_line_has_one_outcome(spark, scratch):
    run_load(spark, landed(spark, [_line("old")]), _paths(scratch))
    stored = read_dataset(spark, f"{scratch}/events")
    lines = landed(spark, [_line("old"), _line("new", "0.1"), _line("new", "0.2"), _line("new", "0.1"),
                           _line("", "-4"), _line("", "inf")])
    header = ["cost" if name == "cost" else name.upper() for name in REQUIRED_COLUMNS]
    text, text_files = _text_file(spark, header, "a,b,c,d,e,1,1,7.25,2025-03-01", " ", "a,b,c,d,e,1,1,NA,x")
    files = text_files.unionByName(spark.createDataFrame(
        [(1, "x", "fields", REQUIRED_COLUMNS, RECEIVED), (3, "y", "fields", ["cost"], RECEIVED)], FILES))
    raw = spark.createDataFrame([(1, 1, "9"), (3, 1, "2"), (3, 1, "2"), (3, 2, None)], RAW)
    outcomes = line_outcomes(lines.union(lines), refused_lines(raw, text, files), stored)
    found = {(r.batch_id, r.outcome): (r.exporter, r.lines, r.cost) for r in spend_by_outcome(outcomes, files).collect()}
    assert found == {
        (1, "already stored"): ("x", 1, 1.5),
        (1, "inserted"): ("x", 1, 0.1),
        (1, "duplicate"): ("x", 2, 0.3),
        (1, "rejected"): ("x", 2, -4.0),
        (2, "refused"): ("x", 2, 7.25),
        (3, "refused"): ("y", 2, 2.0),
    }
