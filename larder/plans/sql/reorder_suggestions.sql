SELECT i.user_id, i.id, i.product_name, i.current_stock,
       CASE WHEN coalesce(i.current_stock <= i.minimum_stock, false) THEN 'critical'
            WHEN coalesce(i.current_stock <= i.reorder_point, false) THEN 'low' ELSE 'normal' END AS status,
       coalesce(o.mean_demand, 100.0) AS daily_demand,
       CASE WHEN i.current_stock IS NULL THEN NULL
            ELSE round_even(greatest(0.0, coalesce(o.mean_demand, 100.0) * 7.0 - i.current_stock), 1) END AS suggested_order
FROM inventory i LEFT JOIN @@demand_outlook o ON o.user_id = i.user_id
