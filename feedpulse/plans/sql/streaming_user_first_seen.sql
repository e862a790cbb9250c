SELECT user_id, source, min(CAST(timezone('UTC', time) AS DATE)) AS start_date
FROM feed_actions
GROUP BY user_id, source
