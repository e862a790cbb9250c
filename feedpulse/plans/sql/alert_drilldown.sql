WITH buckets AS (
  SELECT ts, metric, lag(ts) OVER (PARTITION BY metric ORDER BY ts) AS prev_ts FROM ({{interval_metrics_long}}) l
), alerts AS (
  SELECT ts, metric, prev_ts FROM ({{alert_backtest}}) b JOIN buckets USING (ts, metric)
), dimensions AS (
  SELECT unnest(['os', 'gender', 'age', 'source']) AS dimension
), feed AS (
  SELECT time_bucket(INTERVAL 15 MINUTES, timezone('UTC', time)) AS ts, user_id, action, dimension,
         CASE dimension WHEN 'os' THEN os WHEN 'gender' THEN CAST(gender AS VARCHAR)
                        WHEN 'age' THEN CAST(age AS VARCHAR) ELSE source END AS dimension_value
  FROM feed_actions, dimensions
), known AS (
  SELECT DISTINCT user_id, dimension, dimension_value FROM feed
), messages AS (
  SELECT time_bucket(INTERVAL 15 MINUTES, timezone('UTC', m.time)) AS ts, m.user_id, d.dimension, k.dimension_value
  FROM message_actions m CROSS JOIN dimensions d LEFT JOIN known k ON k.user_id = m.user_id AND k.dimension = d.dimension
), feed_sums AS (
  SELECT ts, dimension, dimension_value, count(DISTINCT user_id) AS users,
         count_if(action = 'view') AS views, count_if(action = 'like') AS likes
  FROM feed GROUP BY ALL
), found AS (
  SELECT 'active_users_feed' AS metric, ts, dimension, dimension_value, users::DOUBLE AS value FROM feed_sums
  UNION ALL SELECT 'views', ts, dimension, dimension_value, views FROM feed_sums
  UNION ALL SELECT 'likes', ts, dimension, dimension_value, likes FROM feed_sums
  UNION ALL SELECT 'ctr', ts, dimension, dimension_value, CASE WHEN views > 0 THEN likes::DOUBLE / views END FROM feed_sums
  UNION ALL SELECT 'active_users_messenger', ts, dimension, dimension_value, count(DISTINCT user_id) FROM messages GROUP BY ALL
  UNION ALL SELECT 'messages', ts, dimension, dimension_value, count(*) FROM messages GROUP BY ALL
), compared AS (
  SELECT a.ts, a.metric, dimension, dimension_value, a.prev_ts,
         max(f.value) FILTER (f.ts = a.ts) AS now, max(f.value) FILTER (f.ts = a.prev_ts) AS before
  FROM alerts a JOIN found f ON f.metric = a.metric AND f.ts IN (a.ts, a.prev_ts) GROUP BY ALL
), filled AS (
  SELECT * EXCLUDE (now, before), CASE WHEN metric = 'ctr' THEN now ELSE coalesce(now, 0) END AS value,
         CASE WHEN metric = 'ctr' THEN before ELSE coalesce(before, 0) END AS prev_value
  FROM compared
)
SELECT ts, metric, dimension, dimension_value, prev_ts, value, prev_value, value - prev_value AS change FROM filled
