SELECT time_bucket(INTERVAL 15 MINUTES, timezone('UTC', time)) AS ts,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users_feed,
       CAST(count_if(action = 'view') AS BIGINT) AS views,
       CAST(count_if(action = 'like') AS BIGINT) AS likes,
       CASE WHEN count_if(action = 'view') = 0 THEN NULL
            ELSE count_if(action = 'like')::DOUBLE / count_if(action = 'view') END AS ctr
FROM feed_actions
GROUP BY 1
