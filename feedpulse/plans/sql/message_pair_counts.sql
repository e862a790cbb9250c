SELECT CAST(timezone('UTC', time) AS DATE) AS date, user_id, receiver_id, CAST(count(*) AS BIGINT) AS messages
FROM message_actions
GROUP BY ALL
