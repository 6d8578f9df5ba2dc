WITH today AS (
    SELECT max(changed_at)::DATE AS as_of FROM stock_changes
), feed AS (
    SELECT *, lag(current_stock) OVER (PARTITION BY product_id ORDER BY seq, change_id) - current_stock AS fall
    FROM (SELECT DISTINCT ON (change_id) * FROM stock_changes, today WHERE changed_at::DATE <= as_of ORDER BY change_id)
), usage AS (
    SELECT product_id, sum(fall) FILTER (reason = 'usage' AND fall > 0) / (any_value(as_of) - min(changed_at::DATE) + 1) AS daily
    FROM feed GROUP BY product_id
), products AS (
    SELECT i.id, i.user_id, u.daily, CASE WHEN current_stock < 0 THEN 0 ELSE current_stock END AS stock,
           expiry_date - as_of AS days, CASE WHEN unit_price >= 0 THEN unit_price END AS price
    FROM inventory i CROSS JOIN today LEFT JOIN usage u ON u.product_id = i.id
), wasted AS (
    SELECT *, stock - daily * CASE WHEN days < 0 THEN 0 ELSE days END AS rest FROM products
)
SELECT id, user_id, daily AS daily_usage, stock / daily AS days_left, days::INT AS days_until_expiry,
       CASE WHEN rest < 0 THEN 0 ELSE rest END AS expected_waste, CASE WHEN rest < 0 THEN 0 ELSE rest END * price AS waste_cost
FROM wasted
