SELECT dimension, dimension_value,
       CAST(sum(views) AS BIGINT) AS views,
       CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(messages_received) AS BIGINT) AS messages_received,
       CAST(sum(messages_sent) AS BIGINT) AS messages_sent,
       CAST(sum(users_received) AS BIGINT) AS users_received,
       CAST(sum(users_sent) AS BIGINT) AS users_sent
FROM (
  SELECT 'os' AS dimension, os AS dimension_value, * EXCLUDE (os) FROM activity
  UNION ALL SELECT 'gender', CAST(gender AS VARCHAR), * EXCLUDE (gender) FROM activity
  UNION ALL SELECT 'age', CAST(age AS VARCHAR), * EXCLUDE (age) FROM activity
) t
GROUP BY dimension, dimension_value
