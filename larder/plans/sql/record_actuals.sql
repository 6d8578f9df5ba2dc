WITH observed AS (
    SELECT user_id, transaction_date AS actual_date, 'overall' AS target_type, NULL::BIGINT AS target_item_id, sum(quantity)::DOUBLE AS actual_demand
    FROM sales_transactions GROUP BY ALL
    UNION ALL
    SELECT user_id, transaction_date, 'item', menu_item_id, sum(quantity)::DOUBLE
    FROM sales_transactions WHERE menu_item_id IS NOT NULL GROUP BY ALL
), answered AS (
    SELECT user_id, forecast_date, target_type, target_item_id, arg_max(id, (created_at, id)) AS forecast_id
    FROM forecasts WHERE status = 'active' GROUP BY ALL
)
SELECT o.*, a.forecast_id FROM observed o LEFT JOIN answered a
    ON a.user_id = o.user_id AND a.forecast_date = o.actual_date AND a.target_type = o.target_type
   AND a.target_item_id IS NOT DISTINCT FROM o.target_item_id
WHERE o.actual_demand IS NOT NULL
