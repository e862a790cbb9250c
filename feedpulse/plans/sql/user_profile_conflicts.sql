WITH tuples AS (
  SELECT user_id, age, gender, os, count(*) AS rows FROM feed_actions GROUP BY ALL
)
SELECT user_id,
       CAST(count(*) AS BIGINT) AS tuples,
       CAST(count(DISTINCT coalesce(os, chr(0) || 'null')) AS BIGINT) AS os_values,
       CAST(sum(rows) AS BIGINT) AS rows
FROM tuples
GROUP BY user_id
HAVING count(*) > 1
