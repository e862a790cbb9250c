WITH f AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS date,
         count_if(action = 'like') AS likes, count_if(action = 'view') AS views,
         count(DISTINCT post_id) AS uniq_posts
  FROM feed_actions
  WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2025-03-12' AND DATE '2025-03-19'
  GROUP BY 1
), m AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS date, count(*) AS messages
  FROM message_actions
  WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2025-03-12' AND DATE '2025-03-19'
  GROUP BY 1
)
SELECT f.date, CAST(likes AS BIGINT) AS likes, CAST(views AS BIGINT) AS views,
       CASE WHEN views = 0 THEN NULL ELSE likes::DOUBLE / views END AS ctr,
       CAST(messages AS BIGINT) AS messages, CAST(uniq_posts AS BIGINT) AS uniq_posts
FROM f JOIN m ON f.date = m.date
