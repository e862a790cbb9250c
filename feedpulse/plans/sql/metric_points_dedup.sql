SELECT metric, segment, timezone('UTC', ts) AS ts, max(value) AS value, CAST(count(*) AS BIGINT) AS points
FROM metric_points
GROUP BY metric, segment, ts
