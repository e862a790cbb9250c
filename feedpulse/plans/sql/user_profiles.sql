SELECT DISTINCT user_id, age, gender, os FROM feed_actions
