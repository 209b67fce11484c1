"""Folders of CSV files, loaded in one run and as a stream.  All file content is made up."""

import csv
import io
import os
import random

import pytest

from adledger.plans.ingest import LoadPaths, run_load
from adledger.sources.csv_folder import csv_files, csv_folder_lines, csv_records, csv_text
from adledger.sources.dataset import read_dataset
from adledger.sources.sinks import read_quarantine

HEADER = "event_id,entity_id,source,event_type,country,impressions,clicks,cost,event_timestamp"
LONG = "x" * 100_000
FILES = {
    "b.csv": f"﻿{HEADER},tracking_url\r\n"
    "1,late,s,view,AT,9,1,1,2025-01-01,\r\n"
    f'2,"two\nlines",s,view,AT,9,1,1,2025-01-01,"{LONG}"\r\n'
    "3,short,s,view,AT,9,1,1,2025-01-01\r\n",
    "a.csv": "cost,event_id,entity_id,source,event_type,country,impressions,clicks,event_timestamp\n"
    "2.5,1,first,s,view,AT,9,1,2025-01-01\n\n"
    '1,4,"a"b,s,view,AT,9,1,2025-01-01\n'
    "1,5,surplus,s,view,AT,9,1,2025-01-01,more\n",
    "c.csv": f"{HEADER.replace('clicks', 'Clicks')}\n6,refused,s,view,AT,9,1,1,2025-01-01\n",
}
EXPECTED = {"1": "first", "2": "two\nlines", "4": '"a"b'}


def _folder(root):
    os.makedirs(f"{root}/exports")
    for name, text in FILES.items():
        with open(f"{root}/exports/{name}", "w", newline="", encoding="utf-8") as file:
            file.write(text)
    return f"{root}/exports"


def _entities(spark, dataset):
    return {r.event_id: r.entity_id for r in read_dataset(spark, dataset).collect()}


def test_folder_loads_from_its_path(spark, scratch):
    records = csv_records(csv_text(spark.read, _folder(scratch)))
    files = csv_files(records)
    assert {r["name"]: (r.batch_id, r.missing_columns) for r in files.collect()} == {
        "a.csv": (1, []), "b.csv": (2, []), "c.csv": (3, ["clicks"]),
    }
    paths = LoadPaths(f"{scratch}/events", f"{scratch}/quarantine", f"{scratch}/report")
    report = run_load(spark, csv_folder_lines(records, files), paths)
    assert (report["records_read"], report["records_valid"], report["duplicates_removed"]) == (6, 4, 1)
    assert _entities(spark, paths.dataset) == EXPECTED
    assert read_dataset(spark, paths.dataset).filter("event_id = '2'").first().tracking_url == LONG
    bad = {(r.batch_id, r.line_no, r.rejection_reason): r.line for r in read_quarantine(spark, paths.quarantine).collect()}
    assert bad == {
        ("1", "4", "malformed row"): "1,5,surplus,s,view,AT,9,1,2025-01-01,more",
        ("2", "3", "malformed row"): "3,short,s,view,AT,9,1,1,2025-01-01",
    }


@pytest.fixture()
def split_bytes(spark):
    """Sets how many bytes of a file one task reads."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = {name: spark.conf.get(name) for name in names}

    def change(size):
        for name in names:
            spark.conf.set(name, size)

    yield change
    for name, value in before.items():
        spark.conf.set(name, value)


def test_one_file_is_shared_among_tasks(spark, scratch, split_bytes):
    """Records equal those of Python's reader, wherever the file is cut."""
    draw = random.Random(4)
    parts = ["a", ",", "\n", "\r\n", '"', "é", " ", "1"]
    texts = {}
    for name in ["one.csv", "two.csv", "plain.csv"]:
        letters = parts if name != "plain.csv" else ["a", "b", " "]
        rows = [["".join(draw.choices(letters, k=draw.randint(0, 9))) for _ in range(3)] for _ in range(60)]
        made = io.StringIO(newline="")
        csv.writer(made, lineterminator="\n").writerows(rows)
        texts[name] = made.getvalue(), rows
    os.makedirs(f"{scratch}/exports")
    for name, (text, _) in texts.items():
        with open(f"{scratch}/exports/{name}", "w", newline="", encoding="utf-8") as file:
            file.write(text)
    for size in ["150", "128MB"]:
        split_bytes(size)
        text = csv_text(spark.read, f"{scratch}/exports")
        if size == "150":
            assert text.rdd.getNumPartitions() > 9
        found = csv_records(text)
        split_bytes("500")
        for name, (_, rows) in texts.items():
            lines = found.where(f"name = '{name}'").orderBy("position").collect()
            assert [r.position for r in lines] == list(range(60))
            assert [next(csv.reader(io.StringIO(r.line, newline=""))) if r.line else [""] for r in lines] == rows


def test_no_row_is_lost_when_the_number_of_cores_changes(spark, scratch, split_bytes):
    os.makedirs(f"{scratch}/exports")
    for number in range(12):
        rows = "".join(f"{number}-{i},c,s,view,AT,9,1,1,2025-01-01\n" for i in range(25))
        with open(f"{scratch}/exports/{number:02}.csv", "w") as file:
            file.write(f"{HEADER}\n{rows}")
    records = csv_records(csv_text(spark.read, f"{scratch}/exports"))
    files = csv_files(records)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    split_bytes("300")
    try:
        assert csv_folder_lines(records, files).select("event_id").distinct().count() == 300
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
