SELECT user_id, transaction_date, count(*)::BIGINT AS transaction_count, sum(quantity)::BIGINT AS items_sold,
       sum(total_amount::DECIMAL(38, 10))::DOUBLE AS total_revenue,
       sum(total_amount::DECIMAL(38, 10))::DOUBLE / nullif(count(total_amount), 0)::DOUBLE AS avg_transaction_value
FROM sales_transactions GROUP BY user_id, transaction_date
