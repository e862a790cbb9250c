WITH feed_day AS (
  SELECT user_id, count_if(action = 'view') AS views, count_if(action = 'like') AS likes
  FROM feed_actions WHERE CAST(timezone('UTC', time) AS DATE) = DATE '2025-03-19'
  GROUP BY user_id
), msg_day AS (
  SELECT * FROM message_actions WHERE CAST(timezone('UTC', time) AS DATE) = DATE '2025-03-19'
), sent AS (
  SELECT user_id, count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_sent FROM msg_day GROUP BY user_id
), received AS (
  SELECT receiver_id AS user_id, count(*) AS messages_received, count(DISTINCT user_id) AS users_received
  FROM msg_day WHERE receiver_id IS NOT NULL GROUP BY receiver_id
), messaging AS (
  SELECT r.user_id, messages_received, messages_sent, users_received, users_sent
  FROM received r JOIN sent s ON r.user_id = s.user_id
), active AS (
  SELECT coalesce(f.user_id, m.user_id) AS user_id, f.views, f.likes,
         m.messages_received, m.messages_sent, m.users_received, m.users_sent
  FROM feed_day f FULL OUTER JOIN messaging m ON f.user_id = m.user_id
), profiles AS (
  SELECT DISTINCT user_id, age, gender, os FROM feed_actions
)
SELECT a.user_id,
       CAST(coalesce(p.age, 0) AS INTEGER) AS age,
       CAST(coalesce(p.gender, 0) AS INTEGER) AS gender,
       coalesce(p.os, '0') AS os,
       CAST(coalesce(views, 0) AS BIGINT) AS views,
       CAST(coalesce(likes, 0) AS BIGINT) AS likes,
       CAST(coalesce(messages_received, 0) AS BIGINT) AS messages_received,
       CAST(coalesce(messages_sent, 0) AS BIGINT) AS messages_sent,
       CAST(coalesce(users_received, 0) AS BIGINT) AS users_received,
       CAST(coalesce(users_sent, 0) AS BIGINT) AS users_sent
FROM active a JOIN profiles p ON a.user_id = p.user_id
