"""Physical-plan properties: no Python on the hot path, pruned scans."""

import inspect

import pytest

from parley.plans import jobs

# Jobs whose work needs Python workers: classifier inference.
PYTHON_JOBS = {"model_sentiment", "score_sentiment"}
WRITING_JOBS = {"ingest_exports", "incremental_ingest", "merge_chat_messages", "quarantine_exports",
                "validate_messages", "score_messages", "incremental_scoring", "export_messages_csv",
                "write_reports", "analyze_exports", "combine_exports", "search_messages", "train_sentiment_model",
                "activity_percentiles", "influential_participants", "chat_topics"}
JOBS = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
              if f.__module__ == jobs.__name__ and not n.startswith("_")
              and n not in WRITING_JOBS)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_python_only_where_needed(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    uses_python = any(op in plan for op in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas",
                                            "FlatMapGroupsInPandas"))
    assert uses_python == (name in PYTHON_JOBS)


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(jobs.hourly_activity(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    schema = scan.split("ReadSchema:")[1]
    assert schema.strip() == "struct<chat_id:string,ts:timestamp_ntz>"


def test_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(jobs.daily_timeline(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "isnotnull(ts" in scan


def test_top_k_limits_before_shuffle(spark, sf001):
    plan = plan_of(jobs.top_words(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_no_cross_join(spark, sf001):
    for name in ("weekday_activity", "activity_heatmap", "sentiment_distribution", "trailing_window"):
        plan = plan_of(getattr(jobs, name)(spark, sf001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
