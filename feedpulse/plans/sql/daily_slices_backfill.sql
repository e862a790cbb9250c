WITH history AS (
{{user_daily_activity_history}}
)
SELECT CAST(date + INTERVAL 1 DAY AS DATE) AS event_date, dimension, dimension_value,
       CAST(sum(views) AS BIGINT) AS views,
       CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(messages_received) AS BIGINT) AS messages_received,
       CAST(sum(messages_sent) AS BIGINT) AS messages_sent,
       CAST(sum(users_received) AS BIGINT) AS users_received,
       CAST(sum(users_sent) AS BIGINT) AS users_sent
FROM (
  SELECT date, 'os' AS dimension, os AS dimension_value, * EXCLUDE (os, date) FROM history
  UNION ALL SELECT date, 'gender', CAST(gender AS VARCHAR), * EXCLUDE (gender, date) FROM history
  UNION ALL SELECT date, 'age', CAST(age AS VARCHAR), * EXCLUDE (age, date) FROM history
) t
GROUP BY ALL
