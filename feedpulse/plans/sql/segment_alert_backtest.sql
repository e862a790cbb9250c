WITH series AS (
  SELECT metric, segment, ts, value FROM ({{metric_points_dedup}}) d
)
SELECT metric, segment, ts, shown_value AS value, deviation_pct FROM ({{trailing_verdicts}}) v WHERE fires
