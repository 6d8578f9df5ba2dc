SELECT user_id, rank::INTEGER AS rank, id, alert_type, title, priority,
       CASE WHEN priority = 'high' THEN 'Action Required' WHEN priority = 'medium' THEN 'Noted' ELSE 'Planned' END AS status_text,
       CAST(timezone('UTC', created_at) AS DATE) AS created_date
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY
              CASE WHEN priority = 'critical' THEN 1 WHEN priority = 'high' THEN 2 WHEN priority = 'medium' THEN 3 ELSE 4 END,
              created_at DESC, id DESC) AS rank
    FROM alerts WHERE resolved = false
) WHERE rank <= 5
