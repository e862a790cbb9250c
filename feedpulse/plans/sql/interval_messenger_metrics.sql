SELECT time_bucket(INTERVAL 15 MINUTES, timezone('UTC', time)) AS ts,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users_messenger,
       CAST(count(*) AS BIGINT) AS messages
FROM message_actions
GROUP BY 1
