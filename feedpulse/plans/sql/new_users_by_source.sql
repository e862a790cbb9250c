SELECT * FROM ({{new_users_by_source_history}}) h
WHERE start_date BETWEEN DATE '2025-03-12' AND DATE '2025-03-19'
