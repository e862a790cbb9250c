SELECT * FROM (
{{daily_slices_backfill}}
) b
WHERE event_date IN (DATE '2025-03-19', DATE '2025-03-20')
