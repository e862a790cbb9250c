WITH feed AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS date, CAST(timezone('UTC', arrived_at) AS DATE) AS arrived, * EXCLUDE (time, arrived_at)
  FROM feed_arrivals
), msg AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS date, CAST(timezone('UTC', arrived_at) AS DATE) AS arrived, user_id, receiver_id
  FROM message_arrivals
), days AS (
  SELECT date, greatest(max(arrived), date) + 1 AS computed_on
  FROM (SELECT date, arrived FROM feed UNION ALL SELECT date, arrived FROM msg) GROUP BY date
), feed_day AS (
  SELECT date, user_id, count_if(action = 'view') AS views, count_if(action = 'like') AS likes FROM feed GROUP BY ALL
), sent AS (
  SELECT date, user_id, count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_sent FROM msg GROUP BY ALL
), received AS (
  SELECT date, receiver_id AS user_id, count(*) AS messages_received, count(DISTINCT user_id) AS users_received
  FROM msg WHERE receiver_id IS NOT NULL GROUP BY ALL
), active AS (
  SELECT * FROM feed_day FULL JOIN (SELECT * FROM sent JOIN received USING (date, user_id)) USING (date, user_id)
), profiles AS (
  SELECT user_id, age, gender, os, min(arrived) AS known FROM feed GROUP BY ALL
), activity AS (
  SELECT a.*, d.computed_on, coalesce(p.os, '0') AS os, coalesce(p.gender, 0) AS gender, coalesce(p.age, 0) AS age
  FROM active a JOIN days d USING (date) JOIN profiles p ON p.user_id = a.user_id AND p.known < d.computed_on
)
SELECT CAST(date + 1 AS DATE) AS event_date, dimension, dimension_value,
       CAST(coalesce(sum(views), 0) AS BIGINT) AS views,
       CAST(coalesce(sum(likes), 0) AS BIGINT) AS likes,
       CAST(coalesce(sum(messages_received), 0) AS BIGINT) AS messages_received,
       CAST(coalesce(sum(messages_sent), 0) AS BIGINT) AS messages_sent,
       CAST(coalesce(sum(users_received), 0) AS BIGINT) AS users_received,
       CAST(coalesce(sum(users_sent), 0) AS BIGINT) AS users_sent,
       computed_on
FROM (
  SELECT 'os' AS dimension, os AS dimension_value, * FROM activity
  UNION ALL SELECT 'gender', CAST(gender AS VARCHAR), * FROM activity
  UNION ALL SELECT 'age', CAST(age AS VARCHAR), * FROM activity
) t
GROUP BY date, dimension, dimension_value, computed_on
