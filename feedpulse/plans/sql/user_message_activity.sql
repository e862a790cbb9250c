WITH day AS (
  SELECT * FROM message_actions WHERE CAST(timezone('UTC', time) AS DATE) = DATE '2025-03-19'
), sent AS (
  SELECT user_id, count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
  FROM day GROUP BY user_id
), received AS (
  SELECT receiver_id AS user_id, count(*) AS messages_received, count(DISTINCT user_id) AS users_received
  FROM day WHERE receiver_id IS NOT NULL GROUP BY receiver_id
)
SELECT r.user_id,
       CAST(r.messages_received AS BIGINT) AS messages_received,
       CAST(s.messages_sent AS BIGINT) AS messages_sent,
       CAST(r.users_received AS BIGINT) AS users_received,
       CAST(s.users_sent AS BIGINT) AS users_sent
FROM received r JOIN sent s ON r.user_id = s.user_id
