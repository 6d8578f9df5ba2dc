SELECT *, checkout_price AS price, checkout_price - base_price AS price_diff,
       (checkout_price - base_price) / nullif(base_price, 0) * 100.0 AS discount_percent
FROM demand_history
