"""Batch loads on small hand-built exports: validation, dedup, merge, report, outputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adledger.operators.validation import exporter_quality, strict_validation, tag_lines
from adledger.plans import ingest as load
from adledger.plans.ingest import LoadPaths, ingest, run_load
from adledger.schema import EVENT_COLUMNS, EVENT_SCHEMA, DataNotReadyError, NoValidEventsError
from adledger.session import setting
from adledger.sources.dataset import append_events, read_dataset, replace_dataset
from adledger.sources.sinks import read_quarantine, read_report
from helpers import landed


def work_paths(root):
    return LoadPaths(f"{root}/events", f"{root}/quarantine", f"{root}/report")


def test_duplicates_and_zero_denominators(spark, scratch):
    rows = [
        ("evt_1", "entity_1", "search", "click", "US", "100", "10", "25.0", "2025-01-01"),
        ("evt_1", "entity_1", "search", "click", "US", "100", "10", "25.0", "2025-01-01"),
        ("evt_2", "entity_2", "social", "view", "CA", "0", "0", "3.0", "2025-01-02"),
        ("evt_3", "entity_3", "direct", "view", "GB", "10", "0", "0.0", "2025-01-03"),
    ]
    paths = work_paths(scratch)
    report = run_load(spark, landed(spark, rows), paths)
    events = {r["event_id"]: r for r in read_dataset(spark, paths.dataset).collect()}
    assert sorted(events) == ["evt_1", "evt_2", "evt_3"]
    assert (events["evt_1"]["ctr"], events["evt_1"]["cpc"]) == (0.1, 2.5)
    assert (events["evt_2"]["ctr"], events["evt_2"]["cpc"]) == (0.0, 0.0)
    folders = sorted(p.name for p in __import__("pathlib").Path(paths.dataset).iterdir() if p.is_dir())
    assert folders == ["event_date=2025-01-01", "event_date=2025-01-02", "event_date=2025-01-03"]
    expected = {
        "records_read": 4, "records_valid": 4, "records_invalid": 0,
        "records_after_deduplication": 3, "duplicates_removed": 1, "records_existing": 0,
        "records_inserted": 3, "records_written": 3, "total_impressions": 110,
        "total_clicks": 10, "total_cost": 28.0,
        "min_event_timestamp": "2025-01-01T00:00:00+00:00",
        "max_event_timestamp": "2025-01-03T00:00:00+00:00",
    }
    assert {k: report[k] for k in expected} == expected
    written = read_report(spark, paths.report).first().asDict()
    assert {k: written[k] for k in expected} == expected
    assert read_quarantine(spark, paths.quarantine).count() == 0
    header = [p for p in __import__("pathlib").Path(paths.quarantine).glob("part-*")]
    assert any(p.read_text().startswith("batch_id,line_no,event_id") for p in header)


def test_quarantine_reasons(spark, scratch):
    rows = [
        ("evt_1", "entity_1", "search", "click", "US", "100", "10", "25.0", "2025-01-01"),
        ("evt_1", "entity_1", "search", "click", "US", "100", "10", "25.0", "2025-01-01"),
        ("evt_2", "entity_2", "social", "view", "CA", "10", "20", "3.0", "2025-01-02"),
        ("evt_3", "entity_3", "direct", "view", "GB", "-1", "0", "1.0", "2025-01-03"),
        ("evt_4", "entity_4", "programmatic", "click", "DE", "5", "1", "2.0", "bad-date"),
    ]
    paths = work_paths(scratch)
    report = run_load(spark, landed(spark, rows), paths)
    assert [r["event_id"] for r in read_dataset(spark, paths.dataset).collect()] == ["evt_1"]
    assert (report["records_read"], report["records_valid"], report["records_invalid"]) == (5, 2, 3)
    assert (report["records_after_deduplication"], report["duplicates_removed"]) == (1, 1)
    reasons = {r["event_id"]: r["rejection_reason"] for r in read_quarantine(spark, paths.quarantine).collect()}
    assert reasons == {
        "evt_2": "clicks greater than impressions",
        "evt_3": "invalid impressions; clicks greater than impressions",
        "evt_4": "invalid event_timestamp",
    }


def test_rerun_and_late_event_by_utc_date(spark, scratch):
    paths = work_paths(scratch)
    first = [("001", "campaign_1", "search", "click", "AT", "100", "10", "20.0", "2025-01-02")]
    both = first + [("1", "campaign_1", "search", "click", "AT", "100", "10", "20.0", "2025-01-02T00:30:00+01:00")]
    run_load(spark, landed(spark, first), paths)
    second = run_load(spark, landed(spark, both), paths)
    rows = read_dataset(spark, paths.dataset).collect()
    assert sorted(r["event_id"] for r in rows) == ["001", "1"]
    assert {r["event_id"]: r["event_date"] for r in rows}["1"] == dt.date(2025, 1, 1)
    assert (second["records_existing"], second["records_inserted"], second["records_written"]) == (1, 1, 2)
    third = run_load(spark, landed(spark, both), paths)
    assert (third["records_existing"], third["records_inserted"], third["records_written"]) == (2, 0, 2)
    assert read_dataset(spark, paths.dataset).count() == 2


def test_first_line_wins_not_earliest_time(spark, scratch):
    rows = [
        ("a", "e", "search", "click", "US", "10", "1", "1.0", "2025-01-05"),
        ("a", "e", "search", "click", "US", "99", "9", "9.0", "2025-01-01"),
        ("b", "e", "search", "click", "US", "-1", "0", "1.0", "2025-01-01"),
        ("b", "e", "search", "click", "US", "7", "0", "1.0", "2025-01-01"),
        (" b", "e", "search", "click", "US", "8", "0", "1.0", "2025-01-01"),
    ]
    late = landed(spark, [("a", "e", "x", "y", "z", "1", "0", "0", "2025-01-01")], batch_id=0,
                  received=dt.datetime(2025, 3, 2))
    paths = work_paths(scratch)
    report = run_load(spark, landed(spark, rows).unionByName(late), paths)
    got = {r["event_id"]: r["impressions"] for r in read_dataset(spark, paths.dataset).collect()}
    assert got == {"a": 10, "b": 7, " b": 8}
    assert report["duplicates_removed"] == 2


def test_stored_id_keeps_its_row(spark, scratch):
    paths = work_paths(scratch)
    run_load(spark, landed(spark, [("k", "e", "s", "t", "c", "10", "1", "1.0", "2025-01-01")]), paths)
    again = run_load(spark, landed(spark, [("k", "e", "s", "t", "c", "50", "5", "9.0", "2025-02-01")]), paths)
    assert again["records_inserted"] == 0
    row = read_dataset(spark, paths.dataset).first()
    assert (row["impressions"], row["cost"], row["event_date"]) == (10, 1.0, dt.date(2025, 1, 1))


def test_all_invalid_first_load_fails_after_quarantine(spark, scratch):
    paths = work_paths(scratch)
    rows = [("  ", "e", "s", "t", "c", "10", "1", "1.0", "2025-01-01"), ("NA", "e", "s", "t", "c", "1", "0", "1", "x")]
    with pytest.raises(NoValidEventsError, match="No valid events to write"):
        run_load(spark, landed(spark, rows), paths)
    assert read_quarantine(spark, paths.quarantine).count() == 2
    with pytest.raises(DataNotReadyError):
        read_dataset(spark, paths.dataset)
    run_load(spark, landed(spark, [("k", "e", "s", "t", "c", "1", "0", "1", "2025-01-01")]), paths)
    later = run_load(spark, landed(spark, rows), paths)
    assert later["records_inserted"] == 0


def test_strict_validation_messages(spark):
    from pyspark.sql import types as T

    base = ["evt_1", "entity_1", "search", "click", "US", "10", "2", "1.5", "2025-01-01T00:00:00"]
    cases = {
        1: (base, None),
        2: (base[:5] + ["-1"] + base[6:], "impressions must be >= 0"),
        3: (base[:6] + ["-1"] + base[7:], "clicks must be >= 0"),
        4: (base[:7] + ["-1"] + base[8:], "cost must be >= 0"),
        5: (base[:6] + ["11"] + base[7:], "clicks must be <= impressions"),
        6: ([None] + base[1:], "event_id must be present"),
        7: ([""] + base[1:], "event_id must be present"),
        8: (base[:8] + ["not-a-timestamp"], "event_timestamp must be parseable"),
        9: (base[:5] + ["abc"] + base[6:], "impressions must be numeric"),
    }
    lines = None
    for batch_id, (row, _) in cases.items():
        frame = landed(spark, [row], batch_id=batch_id)
        lines = frame if lines is None else lines.unionByName(frame)
    header = ["event_id", "entity_id", "source", "event_type", "country", "impressions", "clicks", "cost", "event_timestamp"]
    files = [(b, "fields", header) for b in cases] + [(10, "fields", [h for h in header if h != "cost"])]
    batches = spark.createDataFrame(files, T.StructType([
        T.StructField("batch_id", T.LongType()), T.StructField("stored_as", T.StringType()),
        T.StructField("header", T.ArrayType(T.StringType()))]))
    got = {r["batch_id"]: r["error"] for r in strict_validation(lines, batches).collect()}
    assert got == {**{b: msg for b, (_, msg) in cases.items()}, 10: "Missing required columns: ['cost']"}


def test_measure_edge_cases_and_malformed_label(spark):
    rows = [
        ("a", "e", "s", "t", "c", "10.0", "0", "1", "2025-01-01"),
        ("b", "e", "s", "t", "c", "1e3", "0", "1", "2025-01-01"),
        ("c", "e", "s", "t", "c", " 5 ", "0", "1", "2025-01-01"),
        ("d", "e", "s", "t", "c", "10.5", "0", "1", "2025-01-01"),
        ("e", "e", "s", "t", "c", "inf", "0", "1", "2025-01-01"),
        ("f", "e", "s", "t", "c", "1,000", "0", "1", "2025-01-01"),
        ("\t", "e", "s", "t", "c", "1", "0", "1", "2025-01-01"),
        ("g", "e", "s", "t", "c", "1", "0", "0", "12:30:00"),
    ]
    tagged = tag_lines(landed(spark, rows).withColumn("malformed", F.col("event_id") == "c"))
    got = {r["event_id"]: r["rejection_reason"] for r in tagged.collect()}
    assert got == {
        "a": "", "b": "", "c": "malformed row", "d": "invalid impressions",
        "e": "invalid impressions", "f": "invalid impressions", "\t": "missing event_id",
        "g": "invalid event_timestamp",
    }


def test_load_ignores_partition_count(spark, scratch):
    rows = [(f"id{i % 37}", f"e{i % 5}", "s", "t", "c", str(i), "0", f"{i}.25", "2025-01-0" + str(1 + i % 9))
            for i in range(300)]
    lines = landed(spark, rows)
    results = []
    for n, parts in enumerate([1, 5, 13]):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        merged = ingest(spark, lines.repartition(parts), work_paths(f"{scratch}/{n}"))
        results.append(sorted(tuple(r) for r in merged.collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1] == results[2]
    assert len(results[0]) == 37


def test_validate_events_raises_first_failure(spark):
    from adledger.operators.validation import validate_events

    good = [("evt_1", "entity_1", "search", "click", "US", "10", "2", "1.5", "2025-01-01T00:00:00")]
    validate_events(landed(spark, good))
    validate_events(landed(spark, []))
    with pytest.raises(ValueError, match=r"^clicks must be <= impressions$"):
        validate_events(landed(spark, [good[0][:6] + ("11",) + good[0][7:]]))
    # Checks go column by column (numeric, then >= 0), so impressions fail before cost.
    with pytest.raises(ValueError, match=r"^impressions must be >= 0$"):
        validate_events(landed(spark, [good[0][:7] + ("x",) + good[0][8:], good[0][:5] + ("-1",) + good[0][6:]]))
    with pytest.raises(ValueError, match=r"^cost must be numeric$"):
        validate_events(landed(spark, [good[0][:7] + ("x",) + good[0][8:]]))
    with pytest.raises(ValueError, match=r"Missing required columns: \['cost'\]"):
        validate_events(landed(spark, good).drop("cost"))


def test_replace_mode_rewrites_whole_dataset(spark, scratch):
    paths = work_paths(scratch)
    run_load(spark, landed(spark, [("a", "e", "s", "t", "c", "1", "0", "1", "2025-01-01")]), paths)
    report = run_load(
        spark, landed(spark, [("b", "e", "s", "t", "c", "2", "0", "1", "2025-01-02")]), paths, mode="replace"
    )
    assert report["records_written"] == 2
    assert sorted(r["event_id"] for r in read_dataset(spark, paths.dataset).collect()) == ["a", "b"]
    previous = [p for p in __import__("pathlib").Path(scratch).iterdir() if p.name.startswith(".events-previous-")]
    assert len(previous) == 1


def test_very_large_values_do_not_stop_a_load(spark, scratch):
    most = str(2**63 - 1)
    rows = [
        ("a", "e", "s", "view", "AT", most, "0", "1e25", "2025-01-01"),
        ("b", "e", "s", "view", "AT", most, "0", "2", "2025-01-01"),
    ]
    paths = work_paths(scratch)
    report = run_load(spark, landed(spark, rows), paths)
    # The count total does not fit 64 bits and is null; the cost total is a double sum.
    assert (report["records_written"], report["total_impressions"], report["total_cost"]) == (2, None, 1e25)
    assert read_dataset(spark, paths.dataset).count() == 2


def test_replace_keeps_columns_beyond_the_schema(spark, scratch):
    paths = work_paths(scratch)
    run_load(spark, landed(spark, [("a", "e", "s", "t", "c", "1", "0", "1", "2025-01-01")]), paths)
    extended = read_dataset(spark, paths.dataset).withColumn("note", F.lit("kept"))
    replace_dataset(spark, extended, paths.dataset)
    more = landed(spark, [("b", "e", "s", "t", "c", "2", "0", "1", "2025-01-02")])
    run_load(spark, more, paths, mode="replace")
    found = {r["event_id"]: r["note"] for r in read_dataset(spark, paths.dataset).collect()}
    assert found == {"a": "kept", "b": None}


def test_exporters_are_scored_over_all_their_files(spark):
    def row(key, day="2025-01-01"):
        return (key, "e", "s", "view", "AT", "1", "0", "1", day)

    one = landed(spark, [row("a"), row("a"), row("x", "bad-date")], 1)
    two = landed(spark, [row("a"), row("b")], 2)
    batches = spark.createDataFrame([(1, "p"), (2, "q"), (3, "q"), (4, "r")], "batch_id long, exporter string")
    refused = spark.createDataFrame([(3,), (4,)], "batch_id long")
    found = exporter_quality(tag_lines(one.union(two)), batches, refused).orderBy("exporter")
    assert [tuple(r) for r in found.collect()] == [
        ("p", 1, 0, 3, 1, 1, 1 / 3, 1 / 3),
        ("q", 2, 1, 2, 0, 1, 0.0, 0.5),
        ("r", 1, 1, 0, 0, 0, 0.0, 0.0),
    ]


def test_ids_looked_up_in_one_scan_do_not_exhaust_the_stack(spark, scratch):
    rows = spark.range(30_000).selectExpr("concat('evt_', id) as event_id", "date'2025-03-01' as event_date")
    filled = [F.lit(None).cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA if f.name not in rows.columns]
    append_events(rows.select("*", *filled).select(*EVENT_COLUMNS), f"{scratch}/events")
    stored = read_dataset(spark, f"{scratch}/events")
    ids = [f"evt_{3 * i}" for i in range(load.FEW_IDS)]
    with setting(spark, "spark.sql.parquet.pushdown.inFilterThreshold", load.FEW_IDS):
        assert stored.filter(load.is_among(F.col("event_id"), ids)).count() == 10_000
        assert stored.filter(load.is_among(F.col("event_id"), [])).count() == 0


def test_load_caches_no_event_twice_and_no_landed_text_of_valid_lines(spark, scratch, monkeypatch):
    monkeypatch.setattr(load, "FEW_IDS", 0)
    # Made-up events: "a" is stored first, "c" is rejected.
    first = ("a", "e", "search", "view", "AT", "10", "1", "1.0", "2025-01-01")
    rows = [first, ("b", *first[1:]), ("c", *first[1:5], "ten", *first[6:])]
    paths = work_paths(scratch)
    run_load(spark, landed(spark, [first]), paths)
    run = load.prepare_load(spark, landed(spark, rows), paths)
    assert [r["event_id"] for r in run.inserted_events().collect()] == ["b"]
    assert run.known.columns == ["event_id"] and run.known.is_cached
    assert not run.flagged.is_cached
    texts = {r["event_id"]: (r["impressions"], r["cost"]) for r in run.tagged.collect()}
    assert texts == {"a": (None, None), "b": (None, None), "c": ("ten", "1.0")}
    run.release()
