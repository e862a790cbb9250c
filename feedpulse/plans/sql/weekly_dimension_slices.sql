WITH history AS (
{{user_daily_activity_history}}
), activity AS (
  SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, * EXCLUDE (date) FROM history
)
SELECT week_start, dimension, dimension_value,
       CAST(sum(views) AS BIGINT) AS views,
       CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(messages_received) AS BIGINT) AS messages_received,
       CAST(sum(messages_sent) AS BIGINT) AS messages_sent,
       CAST(sum(users_received) AS BIGINT) AS users_received,
       CAST(sum(users_sent) AS BIGINT) AS users_sent
FROM (
  SELECT week_start, 'os' AS dimension, os AS dimension_value, * EXCLUDE (os, week_start) FROM activity
  UNION ALL SELECT week_start, 'gender', CAST(gender AS VARCHAR), * EXCLUDE (gender, week_start) FROM activity
  UNION ALL SELECT week_start, 'age', CAST(age AS VARCHAR), * EXCLUDE (age, week_start) FROM activity
) t
GROUP BY ALL
