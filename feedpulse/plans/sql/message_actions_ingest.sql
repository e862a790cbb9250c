SELECT user_id, receiver_id, timezone('UTC', time) AS time, CAST(timezone('UTC', time) AS DATE) AS event_date
FROM message_actions
WHERE user_id IS NOT NULL AND time IS NOT NULL
