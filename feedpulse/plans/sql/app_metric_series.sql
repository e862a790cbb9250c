WITH dau AS (
  SELECT date, 'dau' AS metric, count(*)::DOUBLE AS value FROM ({{active_user_days}}) a GROUP BY date
), f AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS date,
         count_if(action = 'like') AS likes, count_if(action = 'view') AS views,
         count(DISTINCT post_id) AS uniq_posts
  FROM feed_actions GROUP BY 1
), m AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS date, count(*) AS messages FROM message_actions GROUP BY 1
), kpis AS (
  SELECT f.date, likes, views, CASE WHEN views = 0 THEN NULL ELSE likes::DOUBLE / views END AS ctr,
         uniq_posts, messages
  FROM f JOIN m ON f.date = m.date
), first AS (
  SELECT user_id, source, min(CAST(timezone('UTC', time) AS DATE)) AS start_date FROM feed_actions GROUP BY ALL
), new_users AS (
  SELECT d.date, 'new_users' AS metric, count(fs.user_id)::DOUBLE AS value
  FROM (SELECT DISTINCT date FROM dau) d LEFT JOIN first fs ON fs.start_date = d.date
  GROUP BY d.date
)
SELECT * FROM dau
UNION ALL SELECT * FROM new_users
UNION ALL SELECT date, 'likes', likes::DOUBLE FROM kpis
UNION ALL SELECT date, 'views', views::DOUBLE FROM kpis
UNION ALL SELECT date, 'ctr', ctr FROM kpis WHERE ctr IS NOT NULL
UNION ALL SELECT date, 'uniq_posts', uniq_posts::DOUBLE FROM kpis
UNION ALL SELECT date, 'messages', messages::DOUBLE FROM kpis
