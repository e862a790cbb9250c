WITH series AS (
  SELECT ts, metric, '' AS segment, value FROM ({{interval_metrics_long}}) l
)
SELECT ts, metric, value, mean, sd, sigma_low AS low, sigma_up AS up,
       coalesce(value IS NOT NULL AND sigma_low IS NOT NULL AND (value < sigma_low OR value > sigma_up), FALSE) AS is_outlier
FROM ({{centred_bands}}) b
