WITH days AS (
  SELECT DISTINCT CAST(timezone('UTC', time) AS DATE) AS date, user_id, true AS in_feed FROM feed_actions
  UNION ALL SELECT DISTINCT CAST(timezone('UTC', time) AS DATE), user_id, false FROM message_actions
), dates AS (
  SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM days
), spans AS (
  SELECT a.date AS from_date, b.date AS to_date FROM dates a JOIN dates b ON a.date <= b.date
), users AS (
  SELECT from_date, to_date, user_id, bool_or(in_feed) AS fed, bool_or(NOT in_feed) AS sent
  FROM spans JOIN days ON date BETWEEN from_date AND to_date GROUP BY ALL
)
SELECT from_date, to_date, count_if(fed)::BIGINT AS feed_users, count_if(sent)::BIGINT AS messenger_users,
       count_if(fed AND sent)::BIGINT AS both_products, count(user_id) AS active_users
FROM spans LEFT JOIN users USING (from_date, to_date) GROUP BY ALL
