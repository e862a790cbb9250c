WITH activity AS (
{{user_daily_activity}}
)
SELECT DATE '2025-03-20' AS event_date, *
FROM (
{{slices_of_activity}}
) s
