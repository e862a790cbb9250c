WITH fired AS (
{{alert_backtest}}
), names AS (
  SELECT unnest(['active_users_feed', 'active_users_messenger', 'views', 'likes', 'ctr', 'messages']) AS metric
)
SELECT n.metric, CAST(count(f.ts) AS BIGINT) AS alerts, min(f.ts) AS first_alert, max(f.ts) AS last_alert
FROM names n LEFT JOIN fired f ON f.metric = n.metric
GROUP BY n.metric
