WITH points AS (
  SELECT metric, segment, count(*) AS points FROM ({{metric_points_dedup}}) d GROUP BY ALL
), fired AS (
  SELECT metric, segment, count(*) AS alerts, max(ts) AS last_alert FROM ({{segment_alert_backtest}}) b GROUP BY ALL
)
SELECT p.metric, p.segment, CAST(p.points AS BIGINT) AS points, CAST(coalesce(f.alerts, 0) AS BIGINT) AS alerts,
       coalesce(f.alerts, 0)::DOUBLE / p.points AS alert_rate, f.last_alert
FROM points p LEFT JOIN fired f ON f.metric = p.metric AND f.segment = p.segment
