WITH feed AS (
    SELECT *, lag(current_stock) OVER (PARTITION BY product_id ORDER BY seq, change_id) AS before
    FROM (SELECT DISTINCT ON (change_id) * FROM stock_changes ORDER BY change_id)
), events AS (
    SELECT f.user_id, f.changed_at::DATE AS waste_date, CASE WHEN before > f.current_stock THEN before - f.current_stock END AS quantity,
           lower(trim(coalesce(i.unit, 'kg'))) = 'kg' AS in_kg, CASE WHEN i.unit_price >= 0 THEN i.unit_price END AS price
    FROM feed f LEFT JOIN inventory i ON i.id = f.product_id WHERE f.reason = 'waste'
)
SELECT user_id, waste_date, count(*) AS waste_events, sum(quantity) FILTER (in_kg) AS waste_kg, sum(quantity * price) AS cost_impact
FROM events GROUP BY ALL
