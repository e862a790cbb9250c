SELECT user_id, CAST(count(*) AS BIGINT) AS messages
FROM message_actions m
WHERE CAST(timezone('UTC', time) AS DATE) = DATE '2025-03-19'
  AND NOT EXISTS (
    SELECT 1 FROM feed_actions f
    WHERE f.user_id = m.user_id AND CAST(timezone('UTC', f.time) AS DATE) = DATE '2025-03-19')
GROUP BY user_id
