WITH noted AS (
    SELECT user_id, transaction_date, nullif(lower(trim(weather_condition)), '') AS weather, count(*) AS n
    FROM sales_transactions GROUP BY ALL
), days AS (
    SELECT user_id, transaction_date, sum(n) AS customers,
           (array_agg(weather ORDER BY n DESC, weather) FILTER (weather IS NOT NULL))[1] AS weather
    FROM noted GROUP BY ALL
), usual AS (
    SELECT user_id, avg(customers) AS customers FROM days WHERE weather IS NOT NULL GROUP BY user_id
)
SELECT d.user_id, d.weather, count(*) AS days, avg(d.customers) AS avg_customers,
       (avg(d.customers) / any_value(u.customers) - 1) * 100 AS impact_percent
FROM days d JOIN usual u ON u.user_id = d.user_id WHERE d.weather IS NOT NULL GROUP BY d.user_id, d.weather
