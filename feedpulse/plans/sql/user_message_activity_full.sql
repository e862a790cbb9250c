WITH day AS (
  SELECT * FROM message_actions WHERE CAST(timezone('UTC', time) AS DATE) = DATE '2025-03-19'
), sent AS (
  SELECT user_id, count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
  FROM day GROUP BY user_id
), received AS (
  SELECT receiver_id AS user_id, count(*) AS messages_received, count(DISTINCT user_id) AS users_received
  FROM day WHERE receiver_id IS NOT NULL GROUP BY receiver_id
)
SELECT coalesce(r.user_id, s.user_id) AS user_id,
       CAST(coalesce(r.messages_received, 0) AS BIGINT) AS messages_received,
       CAST(coalesce(s.messages_sent, 0) AS BIGINT) AS messages_sent,
       CAST(coalesce(r.users_received, 0) AS BIGINT) AS users_received,
       CAST(coalesce(s.users_sent, 0) AS BIGINT) AS users_sent
FROM received r FULL OUTER JOIN sent s ON r.user_id = s.user_id
