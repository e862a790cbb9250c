SELECT * FROM ({{interval_metrics_history}}) h
WHERE ts >= TIMESTAMP '2025-03-17 00:00:00' AND ts < TIMESTAMP '2025-03-18 14:15:00'
