SELECT id, user_id, product_name, category, current_stock, reorder_point, reorder_point - current_stock AS shortage_amount
FROM inventory WHERE current_stock <= reorder_point
