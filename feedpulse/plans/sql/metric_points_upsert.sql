SELECT metric, segment, timezone('UTC', ts) AS ts, max(value) AS value
FROM metric_points
GROUP BY metric, segment, ts
