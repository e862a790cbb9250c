WITH active AS (
  SELECT DISTINCT user_id, date_trunc('week', time)::DATE AS week_start
  FROM (SELECT user_id, time FROM feed_actions UNION ALL SELECT user_id, time FROM message_actions)
), weeks AS (
  SELECT unnest(generate_series(min(week_start)::TIMESTAMP, max(week_start)::TIMESTAMP, INTERVAL 7 DAY))::DATE AS week_start
  FROM active
), judged AS (
  SELECT a.week_start, a.week_start = min(a.week_start) OVER (PARTITION BY a.user_id) AS is_new, p.user_id IS NOT NULL AS stayed
  FROM active a LEFT JOIN active p ON p.user_id = a.user_id AND p.week_start = a.week_start - 7
), lost AS (
  SELECT a.week_start + 7 AS week_start, count(*) AS lost
  FROM active a ANTI JOIN active n ON n.user_id = a.user_id AND n.week_start = a.week_start + 7 GROUP BY 1
)
SELECT w.week_start, count(j.week_start) AS active, count(*) FILTER (is_new) AS new_users, count(*) FILTER (stayed) AS retained,
  count(*) FILTER (NOT is_new AND NOT stayed) AS returned, coalesce(any_value(lost), 0)::BIGINT AS lost
FROM weeks w LEFT JOIN judged j USING (week_start) LEFT JOIN lost l USING (week_start) GROUP BY 1
