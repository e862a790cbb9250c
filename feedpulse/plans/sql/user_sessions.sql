WITH actions AS (
  SELECT user_id, time, action, 1 AS in_feed FROM feed_actions
  UNION ALL SELECT user_id, time, NULL, 0 FROM message_actions
), marked AS (
  SELECT *, CASE WHEN time - lag(time) OVER (PARTITION BY user_id ORDER BY time) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM actions
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY time RANGE UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT user_id, min(time) AS session_start, max(time) AS session_end, sum(in_feed)::BIGINT AS feed_rows,
  count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
  count(*) FILTER (in_feed = 0) AS messages,
  CASE WHEN min(in_feed) = 1 THEN 'feed' WHEN max(in_feed) = 0 THEN 'messenger' ELSE 'both' END AS product
FROM numbered GROUP BY user_id, session
