SELECT h.*, coalesce(c.code, -1)::INTEGER AS center_encoded
FROM demand_history h
LEFT JOIN (
    SELECT center_id, (row_number() OVER (ORDER BY center_id) - 1) AS code
    FROM (SELECT DISTINCT center_id FROM demand_history WHERE center_id IS NOT NULL)
) c USING (center_id)
