WITH checks AS (
  SELECT unnest(generate_series(TIMESTAMP '2025-03-15 00:00:00', TIMESTAMP '2025-03-29 00:00:00', INTERVAL 15 MINUTES)) AS checked_at
), f AS (
  SELECT checked_at, time_bucket(INTERVAL 15 MINUTES, timezone('UTC', time)) AS ts, count(DISTINCT user_id) AS active_users_feed,
         count_if(action = 'view') AS views, count_if(action = 'like') AS likes
  FROM checks JOIN feed_arrivals ON timezone('UTC', arrived_at) < checked_at
    AND timezone('UTC', time) >= date_trunc('day', checked_at) - INTERVAL 1 DAY AND timezone('UTC', time) < checked_at
  GROUP BY ALL
), m AS (
  SELECT checked_at, time_bucket(INTERVAL 15 MINUTES, timezone('UTC', time)) AS ts, count(DISTINCT user_id) AS active_users_messenger,
         count(*) AS messages
  FROM checks JOIN message_arrivals ON timezone('UTC', arrived_at) < checked_at
    AND timezone('UTC', time) >= date_trunc('day', checked_at) - INTERVAL 1 DAY AND timezone('UTC', time) < checked_at
  GROUP BY ALL
), bucket AS (
  SELECT *, likes::DOUBLE / nullif(views, 0) AS ctr, row_number() OVER (PARTITION BY checked_at ORDER BY ts DESC) AS age
  FROM f JOIN m USING (checked_at, ts)
), series AS (
  SELECT ts, unnest(['active_users_feed', 'active_users_messenger', 'views', 'likes', 'ctr', 'messages']) AS metric,
         unnest([active_users_feed, active_users_messenger, views, likes, ctr, messages]::DOUBLE[]) AS value,
         strftime(checked_at, '%Y-%m-%d %H:%M:%S') AS segment, age
  FROM bucket WHERE age <= 12
)
SELECT CAST(segment AS TIMESTAMP) AS checked_at, ts, metric, shown_value AS value, deviation_pct
FROM ({{trailing_verdicts}}) v
WHERE age = 1 AND fires
  AND (value < iqr_low - 1e-9 OR value > iqr_up + 1e-9) AND (value < sigma_low - 1e-9 OR value > sigma_up + 1e-9)
