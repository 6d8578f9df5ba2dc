WITH s AS (
    SELECT *, CASE WHEN current_stock <= minimum_stock THEN 'critical'
                   WHEN current_stock > minimum_stock AND current_stock <= reorder_point THEN 'low' END AS status
    FROM inventory
), top AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, status ORDER BY current_stock, id) AS rn
    FROM s WHERE status IN ('critical', 'low')
), kept AS (
    SELECT *, max(CASE WHEN status = 'critical' THEN rn END) OVER (PARTITION BY user_id) AS ncrit FROM top WHERE rn <= 5
)
SELECT user_id, id,
       (CASE WHEN status = 'critical' THEN rn ELSE coalesce(ncrit, 0) + rn END)::INTEGER AS rank,
       CASE WHEN status = 'critical' THEN 'critical_inventory' ELSE 'low_inventory' END AS alert_type,
       CASE WHEN status = 'critical' THEN 'critical' ELSE 'high' END AS priority,
       CASE WHEN status = 'critical' THEN 'CRITICAL: ' || product_name ELSE 'Low Stock: ' || product_name END AS title,
       CASE WHEN status = 'critical'
            THEN 'Only ' || current_stock::VARCHAR || ' ' || coalesce(unit, 'None') || ' left! Minimum is '
                 || minimum_stock::VARCHAR || ' ' || coalesce(unit, 'None') || '. Order IMMEDIATELY!'
            ELSE current_stock::VARCHAR || ' ' || coalesce(unit, 'None') || ' remaining. Reorder at '
                 || reorder_point::VARCHAR || ' ' || coalesce(unit, 'None') || '.' END AS message
FROM kept
