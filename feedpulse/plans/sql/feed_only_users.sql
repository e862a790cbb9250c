SELECT user_id, CAST(count(*) AS BIGINT) AS feed_rows
FROM feed_actions f
WHERE CAST(timezone('UTC', time) AS DATE) = DATE '2025-03-19'
  AND NOT EXISTS (
    SELECT 1 FROM message_actions m
    WHERE m.user_id = f.user_id AND CAST(timezone('UTC', m.time) AS DATE) = DATE '2025-03-19')
GROUP BY user_id
