WITH series AS (
  SELECT metric, segment, ts, value FROM ({{metric_points_dedup}}) d
)
SELECT metric, segment, ts, value, iqr_low, iqr_up, sigma_low, sigma_up FROM ({{centred_bands}}) b
