"""Dataset reads and writes: scan errors, layout, replace with rollback, compaction, sinks."""

import pathlib

import pytest
from pyspark.sql import functions as F

from adledger.operators.merge import incremental_merge
from adledger.schema import REPORT_COLUMNS, REPORT_SCHEMA, DataNotReadyError
from adledger.session import setting
from adledger.sources import dataset as ds
from adledger.sources.sinks import read_quarantine, read_report, write_quarantine, write_report


def test_scan_missing_or_empty(spark, scratch):
    with pytest.raises(DataNotReadyError, match="data not ready"):
        ds.read_dataset(spark, f"{scratch}/nothing")
    (pathlib.Path(scratch) / "empty" / "event_date=2025-01-01").mkdir(parents=True)
    with pytest.raises(DataNotReadyError):
        ds.read_dataset(spark, f"{scratch}/empty")


def test_quarantine_csv_round_trip(spark, scratch):
    rows = [
        ("1", "2", "a,b", ' "q" ', "  edge  ", "", None, "x\ny", "€4.20", "NA", "12:30:00", 'u,"v"', "r1"),
    ]
    cols = ["batch_id", "line_no", "event_id", "entity_id", "source", "event_type", "country",
            "impressions", "clicks", "cost", "event_timestamp", "tracking_url", "rejection_reason"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    write_quarantine(df, f"{scratch}/q")
    assert [tuple(r) for r in read_quarantine(spark, f"{scratch}/q").collect()] == rows
    write_quarantine(df.limit(0), f"{scratch}/q")
    assert read_quarantine(spark, f"{scratch}/q").count() == 0
    text = "".join(p.read_text() for p in pathlib.Path(f"{scratch}/q").glob("part-*"))
    assert text.startswith("batch_id,line_no,event_id")


def test_report_is_replaced_in_one_step(spark, scratch):
    def report(read, error=False):
        row = {c: None for c in REPORT_COLUMNS} | {"records_read": read}
        made = spark.createDataFrame([row], REPORT_SCHEMA)
        return made.withColumn("total_cost", F.raise_error(F.lit("boom")).cast("double")) if error else made

    path = f"{scratch}/report"
    for read in (1, 2):
        write_report(report(read), path)
        assert [r.records_read for r in read_report(spark, path).collect()] == [read]
    with pytest.raises(Exception, match="boom"):
        write_report(report(3, error=True), path)
    assert read_report(spark, path).first().records_read == 2


def test_ids_are_looked_up_in_file_filters(spark, scratch):
    """A scan for a few ids reads only the files that hold them."""
    path = f"{scratch}/events"
    ids = spark.range(120_000).select(F.sha2(F.col("id").cast("string"), 256).alias("event_id"), "id")
    for part in range(6):
        made = ids.where(F.col("id") % 6 == part).withColumn("event_date", F.lit("2025-01-01").cast("date"))
        ds.append_events(made.coalesce(1), path)
    wanted = [r.event_id for r in ids.where("id in (6, 12)").collect()]
    with setting(spark, "spark.sql.parquet.pushdown.inFilterThreshold", 100):
        stored = ds.read_dataset(spark, path, merge_schema=False)
        held = stored.select("event_id").filter(F.col("event_id").isin([*wanted, *map(str, range(50))]))
        assert len(held.collect()) == 2
        plan = held._jdf.queryExecution().executedPlan()
        scan = plan.collectLeaves().head()
        read = scan.metrics().apply("numOutputRows").value()
    assert 2 <= read <= 20_000
