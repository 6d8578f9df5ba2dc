WITH gu AS (SELECT id FROM users WHERE NOT is_active),
gm AS (SELECT id FROM menu_items WHERE NOT is_active OR user_id IN (SELECT id FROM gu)),
gfile AS (SELECT id FROM uploaded_files WHERE user_id IN (SELECT id FROM gu)),
gprod AS (SELECT id FROM inventory WHERE user_id IN (SELECT id FROM gu)),
gfc AS (
    SELECT id FROM forecasts
    WHERE status = 'archived' OR user_id IN (SELECT id FROM gu) OR target_item_id IN (SELECT id FROM gm)
), marked AS (
    SELECT 'users' AS table_name, NOT is_active AS gone, false AS cleared FROM users
    UNION ALL SELECT 'menu_items', id IN (SELECT id FROM gm), false FROM menu_items
    UNION ALL SELECT 'uploaded_files', id IN (SELECT id FROM gfile), false FROM uploaded_files
    UNION ALL SELECT 'inventory', id IN (SELECT id FROM gprod), false FROM inventory
    UNION ALL SELECT 'forecasts', id IN (SELECT id FROM gfc), input_file_id IN (SELECT id FROM gfile) FROM forecasts
    UNION ALL SELECT 'demand_history', user_id IN (SELECT id FROM gu) OR file_id IN (SELECT id FROM gfile), false FROM demand_history
    UNION ALL SELECT 'stock_changes', user_id IN (SELECT id FROM gu), false FROM stock_changes
    UNION ALL SELECT 'sales_transactions', user_id IN (SELECT id FROM gu), menu_item_id IN (SELECT id FROM gm) FROM sales_transactions
    UNION ALL SELECT 'actuals', user_id IN (SELECT id FROM gu) OR target_item_id IN (SELECT id FROM gm),
                     forecast_id IN (SELECT id FROM gfc) FROM actuals
    UNION ALL SELECT 'alerts', user_id IN (SELECT id FROM gu),
                     coalesce(related_item_id IN (SELECT id FROM gprod), false)
                     OR coalesce(related_forecast_id IN (SELECT id FROM gfc), false) FROM alerts
    UNION ALL SELECT 'forecast_horizons', user_id IN (SELECT id FROM gu), false FROM forecast_horizons
    UNION ALL SELECT 'audit_logs', false, user_id IN (SELECT id FROM gu) FROM audit_logs
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (WHERE NOT coalesce(gone, false)) AS rows_after,
       count(*) FILTER (WHERE NOT coalesce(gone, false) AND cleared) AS rows_set_null
FROM marked GROUP BY table_name
