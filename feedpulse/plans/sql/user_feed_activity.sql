SELECT user_id,
       CAST(count_if(action = 'view') AS BIGINT) AS views,
       CAST(count_if(action = 'like') AS BIGINT) AS likes
FROM feed_actions
WHERE CAST(timezone('UTC', time) AS DATE) = DATE '2025-03-19'
GROUP BY user_id
