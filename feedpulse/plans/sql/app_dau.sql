SELECT * FROM ({{app_dau_history}}) h WHERE date BETWEEN DATE '2025-03-12' AND DATE '2025-03-19'
