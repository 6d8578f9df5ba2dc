WITH refs AS (
    SELECT 'uploaded_files' AS t, 'user_id' AS c, 'users' AS target, user_id AS v, user_id AS u FROM uploaded_files
    UNION ALL SELECT 'demand_history', 'user_id', 'users', user_id, user_id FROM demand_history
    UNION ALL SELECT 'inventory', 'user_id', 'users', user_id, user_id FROM inventory
    UNION ALL SELECT 'menu_items', 'user_id', 'users', user_id, user_id FROM menu_items
    UNION ALL SELECT 'sales_transactions', 'user_id', 'users', user_id, user_id FROM sales_transactions
    UNION ALL SELECT 'forecasts', 'user_id', 'users', user_id, user_id FROM forecasts
    UNION ALL SELECT 'actuals', 'user_id', 'users', user_id, user_id FROM actuals
    UNION ALL SELECT 'alerts', 'user_id', 'users', user_id, user_id FROM alerts
    UNION ALL SELECT 'audit_logs', 'user_id', 'users', user_id, user_id FROM audit_logs
    UNION ALL SELECT 'forecast_horizons', 'user_id', 'users', user_id, user_id FROM forecast_horizons
    UNION ALL SELECT 'demand_history', 'meal_id', 'meals', meal_id, user_id FROM demand_history
    UNION ALL SELECT 'demand_history', 'file_id', 'uploaded_files', file_id, user_id FROM demand_history
    UNION ALL SELECT 'forecasts', 'input_file_id', 'uploaded_files', input_file_id, user_id FROM forecasts
    UNION ALL SELECT 'sales_transactions', 'menu_item_id', 'menu_items', menu_item_id, user_id FROM sales_transactions
    UNION ALL SELECT 'forecasts', 'target_item_id', 'menu_items', target_item_id, user_id FROM forecasts
    UNION ALL SELECT 'actuals', 'target_item_id', 'menu_items', target_item_id, user_id FROM actuals
    UNION ALL SELECT 'actuals', 'forecast_id', 'forecasts', forecast_id, user_id FROM actuals
    UNION ALL SELECT 'alerts', 'related_forecast_id', 'forecasts', related_forecast_id, user_id FROM alerts
    UNION ALL SELECT 'alerts', 'related_item_id', 'inventory', related_item_id, user_id FROM alerts
), targets AS (
    SELECT DISTINCT * FROM (
        SELECT 'users' AS target, id AS v, NULL AS owner FROM users
        UNION ALL SELECT 'meals', meal_id, NULL FROM meals
        UNION ALL SELECT 'uploaded_files', id, user_id FROM uploaded_files
        UNION ALL SELECT 'menu_items', id, user_id FROM menu_items
        UNION ALL SELECT 'forecasts', id, user_id FROM forecasts
        UNION ALL SELECT 'inventory', id, user_id FROM inventory)
)
SELECT r.t AS table_name, r.c AS column_name, count(r.v) AS rows_set, count(r.v) FILTER (g.v IS NULL) AS missing,
       count(*) FILTER (g.owner <> r.u) AS other_tenant
FROM refs r LEFT JOIN targets g ON g.target = r.target AND g.v = r.v GROUP BY ALL
