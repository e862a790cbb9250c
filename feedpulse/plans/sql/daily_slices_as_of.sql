WITH feed AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS date, * FROM feed_actions
), msg AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS date, user_id, receiver_id FROM message_actions
), activity AS (
  SELECT date, user_id, sum(views) AS views, sum(likes) AS likes, sum(received) AS messages_received, sum(sent) AS messages_sent,
         count(DISTINCT from_user) AS users_received, count(DISTINCT to_user) AS users_sent
  FROM (
    SELECT date, user_id, (action = 'view')::INT AS views, (action = 'like')::INT AS likes, 0 AS received, 0 AS sent, NULL AS from_user, NULL AS to_user FROM feed
    UNION ALL SELECT date, user_id, 0, 0, 0, 1, NULL, receiver_id FROM msg
    UNION ALL SELECT date, receiver_id, 0, 0, 1, 0, user_id, NULL FROM msg WHERE receiver_id IS NOT NULL
  ) GROUP BY ALL
), shown AS (
  SELECT date, time, user_id, 'os' AS dimension, os AS dimension_value FROM feed WHERE os IS NOT NULL
  UNION ALL SELECT date, time, user_id, 'gender', CAST(gender AS VARCHAR) FROM feed WHERE gender IS NOT NULL
  UNION ALL SELECT date, time, user_id, 'age', CAST(age AS VARCHAR) FROM feed WHERE age IS NOT NULL
), latest AS (
  SELECT a.date, a.user_id, s.dimension, s.dimension_value,
         row_number() OVER (PARTITION BY a.date, a.user_id, s.dimension ORDER BY s.time DESC, CASE s.dimension WHEN 'os' THEN 0 ELSE s.dimension_value::INT END, s.dimension_value) AS n
  FROM activity a JOIN shown s ON s.user_id = a.user_id AND s.date <= a.date
)
SELECT CAST(a.date + 1 AS DATE) AS event_date, d.dimension, coalesce(l.dimension_value, '0') AS dimension_value,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(messages_received) AS BIGINT) AS messages_received, CAST(sum(messages_sent) AS BIGINT) AS messages_sent,
       CAST(sum(users_received) AS BIGINT) AS users_received, CAST(sum(users_sent) AS BIGINT) AS users_sent
FROM activity a CROSS JOIN (VALUES ('os'), ('gender'), ('age')) d(dimension)
LEFT JOIN latest l ON l.n = 1 AND l.date = a.date AND l.user_id = a.user_id AND l.dimension = d.dimension
GROUP BY ALL
