WITH series AS (
  SELECT ts, metric, '' AS segment, value FROM (
    SELECT ts, 'active_users_feed' AS metric, active_users_feed::DOUBLE AS value FROM ({{interval_metrics}}) h
    UNION ALL SELECT ts, 'active_users_messenger', active_users_messenger::DOUBLE FROM ({{interval_metrics}}) h
    UNION ALL SELECT ts, 'views', views::DOUBLE FROM ({{interval_metrics}}) h
    UNION ALL SELECT ts, 'likes', likes::DOUBLE FROM ({{interval_metrics}}) h
    UNION ALL SELECT ts, 'ctr', ctr FROM ({{interval_metrics}}) h
    UNION ALL SELECT ts, 'messages', messages::DOUBLE FROM ({{interval_metrics}}) h
  ) t
), judged AS (
  SELECT *, row_number() OVER (PARTITION BY metric ORDER BY ts DESC) AS age FROM ({{trailing_verdicts}}) v
)
SELECT ts, metric, shown_value AS value, deviation_pct FROM judged WHERE age = 1 AND fires
