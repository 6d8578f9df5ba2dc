WITH req AS (
    SELECT CASE entity_type WHEN 'file' THEN 'file' WHEN 'inventory' THEN 'product' END AS kind, entity_id AS id, user_id
    FROM audit_logs WHERE action = 'delete' AND entity_id IS NOT NULL
), gf AS (
    SELECT f.id, f.user_id FROM uploaded_files f
    WHERE EXISTS (SELECT 1 FROM req r WHERE r.kind = 'file' AND r.id = f.id AND r.user_id = f.user_id)
), gp AS (
    SELECT i.id, i.user_id FROM inventory i
    WHERE EXISTS (SELECT 1 FROM req r WHERE r.kind = 'product' AND r.id = i.id AND r.user_id = i.user_id)
)
SELECT 'uploaded_files' AS table_name, (SELECT count(*) FROM uploaded_files)::BIGINT AS rows_before,
       (SELECT count(*) FROM uploaded_files f WHERE NOT EXISTS (SELECT 1 FROM gf WHERE gf.id = f.id AND gf.user_id = f.user_id))::BIGINT AS rows_after,
       0::BIGINT AS rows_set_null
UNION ALL
SELECT 'demand_history', (SELECT count(*) FROM demand_history),
       (SELECT count(*) FROM demand_history h WHERE NOT EXISTS (SELECT 1 FROM gf WHERE gf.id = h.file_id)), 0
UNION ALL
SELECT 'forecasts', (SELECT count(*) FROM forecasts), (SELECT count(*) FROM forecasts),
       (SELECT count(*) FROM forecasts x WHERE EXISTS (SELECT 1 FROM gf WHERE gf.id = x.input_file_id))
UNION ALL
SELECT 'inventory', (SELECT count(*) FROM inventory),
       (SELECT count(*) FROM inventory i WHERE NOT EXISTS (SELECT 1 FROM gp WHERE gp.id = i.id AND gp.user_id = i.user_id)), 0
UNION ALL
SELECT 'alerts', (SELECT count(*) FROM alerts), (SELECT count(*) FROM alerts),
       (SELECT count(*) FROM alerts a WHERE EXISTS (SELECT 1 FROM gp WHERE gp.id = a.related_item_id))
