SELECT metric, segment, timezone('UTC', ts) AS ts, max(value) AS value
FROM metric_points
WHERE metric IN ('active_users_feed', 'active_users_messenger', 'views', 'likes', 'ctr', 'messages')
  AND epoch(ts) % 900 = 0
  AND (value IS NULL OR (NOT isnan(value) AND value >= 0))
GROUP BY metric, segment, ts
