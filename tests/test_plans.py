"""Physical plans: pushed filters, pruned partitions and no Python evaluation."""

import pytest

from adledger.functions.timestamps import with_event_time
from adledger.plans import table_queries as tq


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_filters_reach_the_scan(spark, data_root):
    plan = _plan(tq.entity_lookup(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(source), IsNotNull(entity_id), EqualTo(source,search), EqualTo(entity_id,cmp-000-00042)]" in plan
    assert "ReadSchema: struct<entity_id:string,source:string,impressions:bigint,clicks:bigint,cost:double>" in plan


@pytest.mark.parametrize(
    "name",
    ["rejection_reasons", "valid_events", "dedup_first", "new_events", "entity_metrics", "summary_metrics",
     "serve_entity_requests", "csv_scan", "duplicate_conflicts", "dataset_integrity_check"],
)
def test_no_python_evaluation(spark, data_root, name):
    plan = _plan(getattr(tq, name)(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def _executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_limits_rows_before_the_shuffle_and_reads_only_ids(spark, data_root):
    plan = _executed(tq.new_events(spark, f"{data_root}/sf0.001"))
    assert plan.count("WindowGroupLimit") >= 2
    assert "Partial" in plan and "Final" in plan
    stored_scans = [line for line in plan.split("\n") if "stored_events.parquet" in line]
    assert stored_scans and all("ReadSchema: struct<event_id:string>" in line for line in stored_scans)


def test_overview_aggregates_the_fact_table_once(spark, data_root):
    plan = _executed(tq.summary_metrics(spark, f"{data_root}/sf0.001"))
    assert "stored_events.parquet" not in plan
    assert "ExistingRDD" in plan


def test_winning_lines_shuffle_once(spark, data_root):
    plan = _executed(tq.winning_lines(spark, f"{data_root}/sf0.001"))
    assert plan.count("Exchange hashpartitioning(event_id") >= 1
    assert "hashpartitioning(batch_id" not in plan


def test_each_part_of_a_time_is_computed_once(spark):
    lines = spark.createDataFrame([("2025-01-01T10:00:00+02:00",)], "t string")
    plan = with_event_time(lines, "t", "at")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("make_timestamp") + plan.count("maketimestamp") == 1
