WITH series AS (
  SELECT ts, metric, '' AS segment, value FROM ({{interval_metrics_long}}) l
)
SELECT ts, metric, value, q25, q75, q75 - q25 AS iqr, iqr_low AS low, iqr_up AS up,
       coalesce(value IS NOT NULL AND iqr_low IS NOT NULL AND (value < iqr_low OR value > iqr_up), FALSE) AS is_outlier
FROM ({{centred_bands}}) b
