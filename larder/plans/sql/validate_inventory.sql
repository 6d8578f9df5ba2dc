SELECT id, user_id, reason IS NULL AS valid, reason
FROM (
    SELECT id, user_id,
           CASE WHEN regexp_replace(coalesce(product_name, ''), '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = ''
                     THEN 'Product name is required'
                WHEN current_stock < 0 THEN 'Stock cannot be negative'
                WHEN unit_price < 0 THEN 'Price cannot be negative'
                WHEN reorder_point < 0 THEN 'Reorder point cannot be negative'
                WHEN minimum_stock < 0 THEN 'Minimum stock cannot be negative' END AS reason
    FROM inventory
)
