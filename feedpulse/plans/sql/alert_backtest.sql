WITH series AS (
  SELECT ts, metric, '' AS segment, value FROM ({{interval_metrics_long}}) l
)
SELECT ts, metric, shown_value AS value, deviation_pct FROM ({{trailing_verdicts}}) v WHERE fires
