"""Plan shape: filters reach the Parquet scan, no Python runs per row, windows
are partitioned by series."""

import pytest

from feedpulse.plans import activity_jobs, alert_jobs, kpi_jobs, report_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        activity_jobs.run_user_feed_activity,
        activity_jobs.run_user_message_activity,
        kpi_jobs.run_feed_daily_kpis,
        kpi_jobs.run_app_daily_kpis,
        kpi_jobs.run_audience_overlap,
        alert_jobs.run_interval_metrics,
    ],
)
def test_time_filters_are_pushed_to_the_scan(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time" in plan


def test_profiles_read_only_the_columns_they_need(spark, sf0001):
    plan = _plan(activity_jobs.run_user_profiles(spark, sf0001))
    assert "ReadSchema: struct<user_id:bigint,gender:int,age:int,os:string>" in plan


@pytest.mark.parametrize(
    "job",
    [
        activity_jobs.run_user_daily_activity,
        activity_jobs.run_dimension_slices,
        kpi_jobs.run_rolling_active_users,
        kpi_jobs.run_period_over_period,
        report_jobs.run_app_daily_report,
        alert_jobs.run_alert_backtest,
        alert_jobs.run_segment_anomaly_alerts,
        kpi_jobs.run_approx_app_dau,
    ],
)
def test_no_python_evaluation(spark, sf0001, job):
    plan = _optimized(job(spark, sf0001))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_detector_windows_are_partitioned_by_series(spark, sf0001):
    plan = _plan(alert_jobs.run_segment_alert_backtest(spark, sf0001))
    assert "Window [" in plan
    for line in plan.splitlines():
        if "Window [" in line and "WindowGroupLimit" not in line:
            assert "[metric#" in line.split("],")[-2] or "metric" in line
    assert "hashpartitioning(metric" in plan
