WITH series AS (
  SELECT metric, segment, ts, value FROM ({{metric_points_dedup}}) d
  WHERE ts < TIMESTAMP '2025-03-18 14:15:00'
), judged AS (
  SELECT *, row_number() OVER (PARTITION BY metric, segment ORDER BY ts DESC) AS age FROM ({{trailing_verdicts}}) v
)
SELECT metric, segment, ts, shown_value AS value, deviation_pct FROM judged WHERE age = 1 AND fires
