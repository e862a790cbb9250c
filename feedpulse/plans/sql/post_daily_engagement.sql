SELECT CAST(timezone('UTC', time) AS DATE) AS date, post_id,
       CAST(count_if(action = 'view') AS BIGINT) AS views,
       CAST(count_if(action = 'like') AS BIGINT) AS likes,
       CAST(count(DISTINCT CASE WHEN action = 'view' THEN user_id END) AS BIGINT) AS viewers,
       CASE WHEN count_if(action = 'view') = 0 THEN NULL
            ELSE count_if(action = 'like')::DOUBLE / count_if(action = 'view') END AS ctr
FROM feed_actions
WHERE post_id IS NOT NULL
GROUP BY 1, 2
