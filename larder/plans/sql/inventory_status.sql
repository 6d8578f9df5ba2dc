SELECT user_id, rank::INTEGER AS rank, id, product_name, current_stock, reorder_point, minimum_stock, status
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY
              CASE status WHEN 'critical' THEN 1 WHEN 'low' THEN 2 ELSE 3 END, product_name, id) AS rank
    FROM (SELECT *, CASE WHEN coalesce(current_stock <= minimum_stock, false) THEN 'critical'
                         WHEN coalesce(current_stock <= reorder_point, false) THEN 'low' ELSE 'normal' END AS status
          FROM inventory)
) WHERE rank <= 50
