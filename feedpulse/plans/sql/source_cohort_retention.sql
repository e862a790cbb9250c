WITH first AS (
  SELECT user_id, source, min(CAST(timezone('UTC', time) AS DATE)) AS start_date FROM feed_actions GROUP BY ALL
), active AS (
  SELECT DISTINCT user_id, CAST(timezone('UTC', time) AS DATE) AS date FROM feed_actions
), last AS (
  SELECT max(CAST(timezone('UTC', time) AS DATE)) AS last_date FROM feed_actions
), offsets AS (
  SELECT f.*, o.day_offset FROM first f, (SELECT unnest(range(0, 8)) AS day_offset) o
)
SELECT o.start_date, o.source, CAST(o.day_offset AS INTEGER) AS day_offset,
       CAST(count(*) AS BIGINT) AS cohort_users,
       CAST(count(a.user_id) AS BIGINT) AS retained_users,
       count(a.user_id)::DOUBLE / count(*) AS retention
FROM offsets o
CROSS JOIN last l
LEFT JOIN active a ON a.user_id = o.user_id AND a.date = o.start_date + CAST(o.day_offset AS INTEGER)
WHERE o.start_date + CAST(o.day_offset AS INTEGER) <= l.last_date
GROUP BY o.start_date, o.source, o.day_offset
