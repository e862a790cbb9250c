SELECT CAST(timezone('UTC', time) AS DATE) AS date,
       CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
       CAST(count_if(action = 'like') AS BIGINT) AS likes,
       CAST(count_if(action = 'view') AS BIGINT) AS views,
       CASE WHEN count_if(action = 'view') = 0 THEN NULL
            ELSE count_if(action = 'like')::DOUBLE / count_if(action = 'view') END AS ctr
FROM feed_actions
WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2025-03-13' AND DATE '2025-03-19'
GROUP BY 1
