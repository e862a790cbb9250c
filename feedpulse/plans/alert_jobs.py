"""Alerting jobs over the 15-minute app metrics and over segment metric points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.columns import alert_deviation, floor_quarter_hour, ts_literal
from feedpulse.operators import detectors as D
from feedpulse.operators import intervals as I
from feedpulse.operators.drilldown import alert_drilldown
from feedpulse.operators.forecast import forecast_buckets
from feedpulse.operators.long_windows import level_shifts, long_window_alerts
from feedpulse.plans.schedule import alert_clock
from feedpulse.sources.ingest import dedup_metric_points
from feedpulse.sources.schemas import INTERVAL_METRICS
from feedpulse.sources.tables import read_feed_actions, read_message_actions, read_metric_points

SEGMENT_KEYS = ("metric", "segment")


def alert_message(keys=("metric",)) -> F.Column:
    """Readable alert text naming the series, bucket, value and deviation."""
    series = F.concat_ws("/", *[F.col(k) for k in keys])
    return F.format_string(
        "Anomaly in %s at %s: value %s, %s%% against the previous bucket",
        series,
        F.date_format("ts", "yyyy-MM-dd HH:mm"),
        F.col("value").cast("string"),
        F.coalesce(F.col("deviation_pct").cast("string"), F.lit("n/a")),
    )


def _logs(spark, tables_dir):
    return read_feed_actions(spark, tables_dir), read_message_actions(spark, tables_dir)


def history_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.to_long(I.interval_metrics_history(*_logs(spark, tables_dir)))


def run_interval_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.interval_metrics(*_logs(spark, tables_dir), alert_clock(spark))


def run_interval_metrics_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.interval_metrics_history(*_logs(spark, tables_dir))


def run_interval_feed_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.feed_interval_metrics(read_feed_actions(spark, tables_dir))


def run_interval_messenger_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.messenger_interval_metrics(read_message_actions(spark, tables_dir))


def run_interval_metrics_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_long(spark, tables_dir)


def run_interval_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.interval_gaps(*_logs(spark, tables_dir))


def run_iqr_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = D.iqr_bands(history_long(spark, tables_dir))
    return out.select("ts", "metric", "value", "q25", "q75", "iqr", "low", "up", "is_outlier")


def run_sigma_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = D.sigma_bands(history_long(spark, tables_dir))
    return out.select("ts", "metric", "value", "mean", "sd", "low", "up", "is_outlier")


def run_alert_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.alert_backtest(history_long(spark, tables_dir)).select("ts", "metric", "value", "deviation_pct")


def alert_counts(backtest: DataFrame, metrics=INTERVAL_METRICS) -> DataFrame:
    """Firing buckets per metric, with the first and last; one row per listed metric."""
    spark = backtest.sparkSession
    names = spark.createDataFrame([(m,) for m in metrics], "metric string")
    counts = backtest.groupBy("metric").agg(
        F.count(F.lit(1)).alias("alerts"), F.min("ts").alias("first_alert"), F.max("ts").alias("last_alert")
    )
    return F.broadcast(names).join(counts, "metric", "left").select(
        "metric",
        F.coalesce(F.col("alerts"), F.lit(0)).cast("long").alias("alerts"),
        "first_alert",
        "last_alert",
    )


def run_alert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alert_counts(D.alert_backtest(history_long(spark, tables_dir)))


def latest_series_values(series: DataFrame, keys=("metric",)) -> DataFrame:
    """Newest row of each series and the row before it, with the alert-style deviation."""
    recent = D.latest_rows(series, keys, 2)
    newest = recent.where(F.col("_age") == 1).select(*keys, "ts", "value")
    before = recent.where(F.col("_age") == 2).select(
        *keys, F.col("ts").alias("prev_ts"), F.col("value").alias("prev_value")
    )
    return newest.join(before, list(keys), "left").select(
        *keys, "ts", "value", "prev_ts", "prev_value", alert_deviation("value", "prev_value").alias("deviation_pct")
    )


def run_latest_series_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    series = I.to_long(I.interval_metrics(*_logs(spark, tables_dir), alert_clock(spark)))
    return latest_series_values(series)


def run_interval_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert run at the configured clock: judge each metric's last closed bucket."""
    series = I.to_long(I.interval_metrics(*_logs(spark, tables_dir), alert_clock(spark)))
    fired = D.latest_alerts(series)
    return fired.select("ts", "metric", "value", "deviation_pct", alert_message().alias("message"))


def clean_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_metric_points(read_metric_points(spark, tables_dir))


def run_metric_points_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_series(spark, tables_dir)


def run_segment_band_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    bands = D.band_history(clean_series(spark, tables_dir).drop("points"), SEGMENT_KEYS)
    return bands.select("metric", "segment", "ts", "value", "iqr_low", "iqr_up", "sigma_low", "sigma_up")


def run_segment_anomaly_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    fired = D.latest_alerts(clean_series(spark, tables_dir).drop("points"), SEGMENT_KEYS)
    return fired.select(
        "metric", "segment", "ts", "value", "deviation_pct", alert_message(SEGMENT_KEYS).alias("message")
    )


def run_segment_alert_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = D.alert_backtest(clean_series(spark, tables_dir).drop("points"), SEGMENT_KEYS)
    return out.select("metric", "segment", "ts", "value", "deviation_pct")


def segment_alert_summary(series: DataFrame, backtest: DataFrame, keys=SEGMENT_KEYS) -> DataFrame:
    """Points, alerts, alert rate and last alert per series, including quiet series."""
    points = series.groupBy(*keys).agg(F.count(F.lit(1)).alias("points"))
    alerts = backtest.groupBy(*keys).agg(F.count(F.lit(1)).alias("alerts"), F.max("ts").alias("last_alert"))
    joined = points.join(alerts, list(keys), "left")
    alerts_col = F.coalesce(F.col("alerts"), F.lit(0)).cast("long")
    return joined.select(
        *keys,
        F.col("points").cast("long").alias("points"),
        alerts_col.alias("alerts"),
        F.try_divide(alerts_col.cast("double"), F.col("points").cast("double")).alias("alert_rate"),
        "last_alert",
    )


def run_segment_alert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    series = clean_series(spark, tables_dir).drop("points")
    return segment_alert_summary(series, D.alert_backtest(series, SEGMENT_KEYS))


def run_anomaly_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert rule on the segment series as of the configured clock."""
    cutoff = floor_quarter_hour(alert_clock(spark))
    series = clean_series(spark, tables_dir).drop("points").where(F.col("ts") < ts_literal(cutoff))
    return D.latest_alerts(series, SEGMENT_KEYS).select("metric", "segment", "ts", "value", "deviation_pct")


def run_interval_metric_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal forecast of the next day of every metric and segment series."""
    return forecast_buckets(clean_series(spark, tables_dir).drop("points"))


def run_alert_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents of the whole-log alert replay: runs of consecutive firing buckets."""
    incidents = D.alert_incidents(history_long(spark, tables_dir))
    return incidents.select("metric", "start_ts", "end_ts", F.col("buckets").cast("long").alias("buckets"), "peak_deviation_pct")


def run_alert_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each group of users moved the metric of every alert in the logs."""
    return alert_drilldown(*_logs(spark, tables_dir))


def run_long_window_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points of every metric and segment series that are extreme against the day and the week before."""
    return long_window_alerts(clean_series(spark, tables_dir))


def run_metric_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Levels at which each 15-minute metric stayed for a day or longer."""
    return level_shifts(history_long(spark, tables_dir))
