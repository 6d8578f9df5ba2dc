WITH feed AS (
    SELECT DISTINCT ON (change_id) * FROM stock_changes ORDER BY change_id
), w AS (
    SELECT *, lag(current_stock > reorder_point) OVER (PARTITION BY product_id ORDER BY seq, change_id) AS prev_above FROM feed
)
SELECT product_id, user_id, change_id, seq, 'low_inventory' AS alert_type, 'high' AS priority,
       'Low Inventory Alert: ' || product_name AS title,
       'Current stock (' || current_stock::VARCHAR || ') is below reorder point (' || reorder_point::VARCHAR || ')' AS message,
       json_object('item', product_name, 'current', current_stock, 'reorder', reorder_point)::VARCHAR AS details
FROM w WHERE op = 'update' AND coalesce(prev_above, false) AND coalesce(current_stock <= reorder_point, false)
