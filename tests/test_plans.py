"""Physical plan shape: shuffles, Python evaluation, filter pushdown and column pruning."""

import os

from compare import data_root
from tickframe.plans import jobs
from tickframe.plans.features import build_features


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_stage_is_one_exchange_without_python(spark):
    bars = spark.read.parquet(os.path.join(data_root(), "sf0.01", "daily_bars.parquet"))
    plan = plan_of(build_features(bars))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    # The 1990 cut-off reaches the Parquet reader.
    assert "GreaterThanOrEqual(date,1990-01-01)" in plan.split("PushedFilters: ")[1].split("]")[0]


def test_indicator_job_reads_only_needed_columns(spark):
    plan = plan_of(jobs.sma(spark, os.path.join(data_root(), "sf0.01")))
    assert "ReadSchema: struct<ticker:string,date:date,close:float>" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_metrics_pre_aggregate_before_the_shuffle(spark):
    plan = plan_of(jobs.mean_absolute_error(spark, os.path.join(data_root(), "sf0.01")))
    assert "partial_max_by" in plan
    assert "EvalPython" not in plan
