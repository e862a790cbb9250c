WITH f AS (
  SELECT time_bucket(INTERVAL 15 MINUTES, timezone('UTC', time)) AS ts, count(*) AS n FROM feed_actions GROUP BY 1
), m AS (
  SELECT time_bucket(INTERVAL 15 MINUTES, timezone('UTC', time)) AS ts, count(*) AS n FROM message_actions GROUP BY 1
), bounds AS (
  SELECT min(ts) AS lo, max(ts) AS hi FROM (SELECT ts FROM f UNION ALL SELECT ts FROM m) t
), calendar AS (
  SELECT unnest(generate_series(lo, hi, INTERVAL 15 MINUTES)) AS ts FROM bounds
)
SELECT c.ts, CAST(coalesce(f.n, 0) AS BIGINT) AS feed_rows, CAST(coalesce(m.n, 0) AS BIGINT) AS message_rows
FROM calendar c LEFT JOIN f ON f.ts = c.ts LEFT JOIN m ON m.ts = c.ts
WHERE f.n IS NULL OR m.n IS NULL
