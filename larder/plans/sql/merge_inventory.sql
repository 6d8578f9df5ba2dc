WITH RECURSIVE feed AS (
    SELECT DISTINCT ON (change_id) * FROM stock_changes ORDER BY change_id
), ev AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY seq, change_id) AS k FROM feed
), ids AS (
    SELECT id AS product_id FROM inventory UNION SELECT product_id FROM feed
), st(product_id, k, present, owner, product_name, current_stock, reorder_point, minimum_stock, last_updated) AS (
    SELECT ids.product_id, 0::BIGINT, i.id IS NOT NULL, i.user_id, i.product_name, i.current_stock,
           i.reorder_point, i.minimum_stock, i.last_updated
    FROM ids LEFT JOIN inventory i ON i.id = ids.product_id
    UNION ALL
    SELECT s.product_id, e.k,
           CASE WHEN e.op = 'insert' AND NOT s.present THEN true
                WHEN e.op = 'delete' AND s.present AND s.owner = e.user_id THEN false ELSE s.present END,
           CASE WHEN e.op = 'insert' AND NOT s.present THEN e.user_id ELSE s.owner END,
           CASE WHEN e.op = 'insert' AND NOT s.present THEN e.product_name
                WHEN e.op = 'update' AND s.present AND s.owner = e.user_id THEN e.product_name ELSE s.product_name END,
           CASE WHEN e.op = 'insert' AND NOT s.present THEN coalesce(e.current_stock, 0.0)
                WHEN e.op = 'update' AND s.present AND s.owner = e.user_id THEN e.current_stock ELSE s.current_stock END,
           CASE WHEN e.op = 'insert' AND NOT s.present THEN coalesce(e.reorder_point, 50.0)
                WHEN e.op = 'update' AND s.present AND s.owner = e.user_id THEN e.reorder_point ELSE s.reorder_point END,
           CASE WHEN e.op = 'insert' AND NOT s.present THEN coalesce(e.minimum_stock, 20.0)
                WHEN e.op = 'update' AND s.present AND s.owner = e.user_id THEN e.minimum_stock ELSE s.minimum_stock END,
           CASE WHEN (e.op = 'insert' AND NOT s.present) OR (e.op = 'update' AND s.present AND s.owner = e.user_id)
                THEN e.changed_at ELSE s.last_updated END
    FROM st s JOIN ev e ON e.product_id = s.product_id AND e.k = s.k + 1
)
SELECT product_id AS id, owner AS user_id, product_name, current_stock, reorder_point, minimum_stock, last_updated
FROM st
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY k DESC) = 1 AND present
