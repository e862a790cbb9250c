SELECT 'feed_actions' AS log, date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT row_key) AS BIGINT) AS distinct_rows,
       CAST(count(*) - count(DISTINCT row_key) AS BIGINT) AS repeated_rows
FROM (SELECT CAST(timezone('UTC', time) AS DATE) AS date,
             (user_id, post_id, action, time, gender, age, os, source, country, city) AS row_key
      FROM feed_actions) f
GROUP BY date
UNION ALL
SELECT 'message_actions', date, CAST(count(*) AS BIGINT),
       CAST(count(DISTINCT row_key) AS BIGINT),
       CAST(count(*) - count(DISTINCT row_key) AS BIGINT)
FROM (SELECT CAST(timezone('UTC', time) AS DATE) AS date, (user_id, receiver_id, time) AS row_key
      FROM message_actions) m
GROUP BY date
