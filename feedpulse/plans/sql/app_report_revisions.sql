WITH days AS (
  SELECT CAST(unnest(generate_series(DATE '2025-03-15', DATE '2025-03-28', INTERVAL 1 DAY)) AS DATE) AS date
), reports AS (
  SELECT date, final, CASE WHEN final THEN TIMESTAMP '9999-01-01' ELSE date + INTERVAL 35 HOUR END AS sent_at
  FROM days, (VALUES (false), (true)) v(final)
), f AS (
  SELECT r.date, final, user_id, post_id, action FROM reports r
  JOIN feed_arrivals a ON CAST(timezone('UTC', time) AS DATE) = r.date AND timezone('UTC', arrived_at) < sent_at
), m AS (
  SELECT r.date, final, user_id FROM reports r
  JOIN message_arrivals a ON CAST(timezone('UTC', time) AS DATE) = r.date AND timezone('UTC', arrived_at) < sent_at
), users AS (
  SELECT date, final, count(*) AS dau, count_if(fed AND NOT sent) AS feed_only, count_if(sent AND NOT fed) AS messenger_only, count_if(fed AND sent) AS both_products
  FROM (SELECT date, final, user_id, bool_or(in_feed) AS fed, bool_or(NOT in_feed) AS sent
        FROM (SELECT date, final, user_id, true AS in_feed FROM f UNION ALL SELECT date, final, user_id, false FROM m) GROUP BY ALL) GROUP BY ALL
), first AS (
  SELECT r.date, final, source, min(CAST(timezone('UTC', time) AS DATE)) AS start_date
  FROM reports r JOIN feed_arrivals a ON timezone('UTC', arrived_at) < sent_at GROUP BY r.date, final, user_id, source
), fresh AS (
  SELECT date, final, count(*) AS new_users, count_if(source = 'ads') AS new_users_ads, count_if(source = 'organic') AS new_users_organic
  FROM first WHERE start_date = date GROUP BY ALL
), kpis AS (
  SELECT date, final, likes, views, likes::DOUBLE / nullif(views, 0) AS ctr, uniq_posts, messages
  FROM (SELECT date, final, count_if(action = 'like') AS likes, count_if(action = 'view') AS views, count(DISTINCT post_id) AS uniq_posts FROM f GROUP BY ALL)
  JOIN (SELECT date, final, count(*) AS messages FROM m GROUP BY ALL) USING (date, final)
), long AS (
  SELECT date, final,
    unnest(['dau', 'feed_only', 'messenger_only', 'both_products', 'new_users', 'new_users_ads', 'new_users_organic', 'ctr', 'views', 'likes', 'uniq_posts', 'messages']) AS metric,
    unnest([coalesce(dau, 0), coalesce(feed_only, 0), coalesce(messenger_only, 0), coalesce(both_products, 0), coalesce(new_users, 0),
            coalesce(new_users_ads, 0), coalesce(new_users_organic, 0), ctr, views, likes, uniq_posts, messages]::DOUBLE[]) AS value
  FROM reports LEFT JOIN users USING (date, final) LEFT JOIN fresh USING (date, final) LEFT JOIN kpis USING (date, final)
), pairs AS (
  SELECT s.date, s.metric, s.value AS value_sent, f.value AS value_final
  FROM long s JOIN long f ON s.date = f.date AND s.metric = f.metric AND NOT s.final AND f.final
)
SELECT *, round_even((value_final * 100 / nullif(value_sent, 0) - 100) * 100, 0) / 100 + 0.0 AS revision_pct FROM pairs
