WITH sold AS (
    SELECT m.id, coalesce(sum(s.quantity), 0)::BIGINT AS units, coalesce(sum(s.total_amount::DECIMAL(38, 10)), 0) AS revenue
    FROM menu_items m LEFT JOIN sales_transactions s ON s.menu_item_id = m.id AND s.user_id = m.user_id
    GROUP BY m.id
), days AS (
    SELECT user_id, count(DISTINCT transaction_date) AS n FROM sales_transactions GROUP BY user_id
), dishes AS (
    SELECT m.id, m.user_id, units, revenue::DOUBLE AS revenue, revenue::DOUBLE - units * m.cost_to_make AS profit,
           max(units) OVER (PARTITION BY m.user_id) AS best
    FROM menu_items m JOIN sold USING (id)
)
SELECT id, user_id, units AS units_sold, revenue, profit AS gross_profit,
       CASE WHEN revenue <> 0 THEN profit / revenue END AS profit_margin,
       coalesce(units / days.n, 0.0) AS avg_daily_sales,
       CASE WHEN best > 0 THEN units / best ELSE 0.0 END AS popularity_score
FROM dishes LEFT JOIN days USING (user_id)
