SELECT u.id AS user_id,
       coalesce(a.product_count, 0)::BIGINT AS product_count,
       coalesce(a.critical_count, 0)::BIGINT AS critical_count,
       coalesce(a.low_count, 0)::BIGINT AS low_count,
       coalesce(round_even(a.value, 2)::DOUBLE, 0.0) AS total_value
FROM users u LEFT JOIN (
    SELECT user_id, count(*) AS product_count,
           count(*) FILTER (WHERE current_stock <= minimum_stock) AS critical_count,
           count(*) FILTER (WHERE current_stock <= reorder_point AND current_stock > minimum_stock) AS low_count,
           sum((current_stock * unit_price)::DECIMAL(30, 10)) FILTER (WHERE unit_price > 0 AND current_stock IS NOT NULL) AS value
    FROM inventory GROUP BY user_id
) a ON a.user_id = u.id
