SELECT id, transaction_date, (isodow(transaction_date) % 7)::INTEGER AS day_of_week,
       isodow(transaction_date) IN (6, 7) AS is_weekend
FROM sales_transactions
