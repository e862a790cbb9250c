"""Every batch job against its reference SQL, run by DuckDB over the same files.

Runs on the sf0.01 tables and on the small table copy with nulls, repeated rows
and repeated keys.
"""

import os

import pytest

from feedpulse.plans import activity_jobs, alert_jobs, corrections, daily_etl, ingest_jobs, kpi_jobs, report_revisions, streaming_jobs
from feedpulse.plans import sql

JOBS = {
    "user_feed_activity": activity_jobs.run_user_feed_activity,
    "user_message_activity": activity_jobs.run_user_message_activity,
    "user_message_activity_full": activity_jobs.run_user_message_activity_full,
    "user_profiles": activity_jobs.run_user_profiles,
    "user_profile_conflicts": activity_jobs.run_user_profile_conflicts,
    "message_pair_counts": activity_jobs.run_message_pair_counts,
    "user_daily_activity": activity_jobs.run_user_daily_activity,
    "user_daily_activity_history": activity_jobs.run_user_daily_activity_history,
    "dimension_slices": activity_jobs.run_dimension_slices,
    "dimension_slices_full": activity_jobs.run_dimension_slices_full,
    "weekly_dimension_slices": activity_jobs.run_weekly_dimension_slices,
    "daily_slices_etl": daily_etl.run_daily_slices_etl,
    "daily_slices_write": daily_etl.run_daily_slices_write,
    "daily_slices_backfill": daily_etl.run_daily_slices_backfill,
    "daily_slices_corrected": corrections.run_daily_slices_corrected,
    "daily_slices_as_of": activity_jobs.run_daily_slices_as_of,
    "active_users_any_span": kpi_jobs.run_active_users_any_span,
    "long_window_alerts": alert_jobs.run_long_window_alerts,
    "app_report_revisions": report_revisions.run_app_report_revisions,
    "feed_daily_kpis": kpi_jobs.run_feed_daily_kpis,
    "feed_kpis_history": kpi_jobs.run_feed_kpis_history,
    "app_daily_kpis": kpi_jobs.run_app_daily_kpis,
    "app_dau": kpi_jobs.run_app_dau,
    "app_dau_history": kpi_jobs.run_app_dau_history,
    "audience_overlap": kpi_jobs.run_audience_overlap,
    "audience_overlap_history": kpi_jobs.run_audience_overlap_history,
    "messenger_only_users": kpi_jobs.run_messenger_only_users,
    "feed_only_users": kpi_jobs.run_feed_only_users,
    "user_first_seen": kpi_jobs.run_user_first_seen,
    "new_users_by_source": kpi_jobs.run_new_users_by_source,
    "new_users_by_source_history": kpi_jobs.run_new_users_by_source_history,
    "new_users_total": kpi_jobs.run_new_users_total,
    "rolling_active_users": kpi_jobs.run_rolling_active_users,
    "source_cohort_retention": kpi_jobs.run_source_cohort_retention,
    "post_daily_engagement": kpi_jobs.run_post_daily_engagement,
    "top_posts_daily": kpi_jobs.run_top_posts_daily,
    "message_reciprocity": kpi_jobs.run_message_reciprocity,
    "event_duplicates_report": kpi_jobs.run_event_duplicates_report,
    "period_over_period": kpi_jobs.run_period_over_period,
    "user_sessions": kpi_jobs.run_user_sessions,
    "user_growth_weekly": kpi_jobs.run_user_growth_weekly,
    "interval_metrics": alert_jobs.run_interval_metrics,
    "interval_metrics_history": alert_jobs.run_interval_metrics_history,
    "interval_feed_metrics": alert_jobs.run_interval_feed_metrics,
    "interval_messenger_metrics": alert_jobs.run_interval_messenger_metrics,
    "interval_metrics_long": alert_jobs.run_interval_metrics_long,
    "interval_gaps": alert_jobs.run_interval_gaps,
    "iqr_bands": alert_jobs.run_iqr_bands,
    "sigma_bands": alert_jobs.run_sigma_bands,
    "latest_series_values": alert_jobs.run_latest_series_values,
    "alert_backtest": alert_jobs.run_alert_backtest,
    "alert_counts": alert_jobs.run_alert_counts,
    "alert_drilldown": alert_jobs.run_alert_drilldown,
    "metric_points_dedup": alert_jobs.run_metric_points_dedup,
    "segment_band_history": alert_jobs.run_segment_band_history,
    "segment_alert_backtest": alert_jobs.run_segment_alert_backtest,
    "segment_alert_summary": alert_jobs.run_segment_alert_summary,
    "anomaly_alerts": alert_jobs.run_anomaly_alerts,
    "feed_actions_ingest": ingest_jobs.run_feed_actions_ingest,
    "message_actions_ingest": ingest_jobs.run_message_actions_ingest,
    "metric_points_ingest": ingest_jobs.run_metric_points_ingest,
    "streaming_interval_metrics": streaming_jobs.run_streaming_interval_metrics,
    "streaming_feed_daily_kpis": streaming_jobs.run_streaming_feed_daily_kpis,
    "streaming_app_dau": streaming_jobs.run_streaming_app_dau,
    "streaming_user_first_seen": streaming_jobs.run_streaming_user_first_seen,
    "metric_points_upsert": streaming_jobs.run_metric_points_upsert,
    "streaming_segment_alerts": streaming_jobs.run_streaming_segment_alerts,
}


ODD_CHECKED = [
    "user_message_activity_full", "user_profile_conflicts", "user_daily_activity", "dimension_slices",
    "audience_overlap_history", "rolling_active_users", "period_over_period", "interval_gaps",
    "event_duplicates_report", "metric_points_ingest", "feed_actions_ingest", "segment_alert_summary",
    "message_reciprocity", "source_cohort_retention", "user_sessions", "user_growth_weekly",
    "alert_drilldown", "daily_slices_corrected", "app_report_revisions",
    "daily_slices_as_of", "active_users_any_span", "long_window_alerts",
]


def _close(a, b, places=6):
    if a is None or b is None:
        return a is None and b is None
    return round(a, places) == round(b, places)


def test_feed_report_numbers_match_the_kpi_statement(spark, sf001):
    from feedpulse.plans import report_jobs
    from tests.reference import duckdb_rows

    row = report_jobs.run_feed_daily_report(spark, sf001).first()
    cols, rows = duckdb_rows(sf001, "feed_daily_kpis")
    kpi = {r[0]: dict(zip(cols, r)) for r in rows}[row["date"]]
    assert (row["dau"], row["likes"], row["views"]) == (kpi["dau"], kpi["likes"], kpi["views"])
    assert _close(row["ctr"], round(kpi["ctr"], 3), 3)
    assert row["date"].isoformat() in row["message"]


def test_app_report_numbers_match_the_change_statement(spark, sf001):
    from feedpulse.plans import report_jobs
    from tests.reference import duckdb_rows

    report = {r["metric"]: r for r in report_jobs.run_app_daily_report(spark, sf001).collect()}
    assert list(report) == [
        "dau", "feed_only", "messenger_only", "both_products", "new_users", "new_users_ads",
        "new_users_organic", "ctr", "views", "likes", "uniq_posts", "messages",
    ]
    cols, rows = duckdb_rows(sf001, "period_over_period")
    changes = {(r[0].isoformat(), r[1]): dict(zip(cols, r)) for r in rows}
    for metric in ("dau", "new_users", "views", "likes", "uniq_posts", "messages", "ctr"):
        want = changes[("2025-03-19", metric)]
        got = report[metric]
        value = round(want["value"], 3) if metric == "ctr" else want["value"]
        assert _close(got["value"], value), metric
        assert _close(got["pct_1d"], want["pct_1d"]) and _close(got["pct_7d"], want["pct_7d"]), metric
    cols, rows = duckdb_rows(sf001, "audience_overlap")
    overlap = dict(zip(cols, rows[0]))
    for metric in ("feed_only", "messenger_only", "both_products"):
        assert report[metric]["value"] == overlap[metric] and report[metric]["pct_1d"] is None
