WITH p AS (SELECT CAST(timezone('UTC', max(created_at)) AS DATE) AS as_of FROM forecasts),
m AS (
    SELECT f.user_id, avg(f.predicted_demand) AS mean
    FROM forecasts f, p WHERE f.forecast_date BETWEEN p.as_of AND p.as_of + 7 GROUP BY f.user_id
)
SELECT u.id AS user_id, coalesce(nullif(m.mean, 0), 100.0) AS mean_demand,
       round_even(coalesce(nullif(m.mean, 0), 100.0), 0)::BIGINT AS daily,
       round_even(coalesce(nullif(m.mean, 0), 100.0) * 7.0, 0)::BIGINT AS weekly
FROM users u LEFT JOIN m ON m.user_id = u.id
