SELECT user_id, post_id, action, timezone('UTC', time) AS time, gender, age, os, source, country, city,
       CAST(timezone('UTC', time) AS DATE) AS event_date
FROM feed_actions
WHERE user_id IS NOT NULL AND time IS NOT NULL AND action IN ('view', 'like')
