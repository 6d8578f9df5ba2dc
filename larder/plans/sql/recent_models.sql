WITH p AS (SELECT max(created_at) AS as_of FROM forecasts),
last AS (SELECT user_id, model_name, max(created_at) AS last_used FROM forecasts GROUP BY ALL),
top AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY last_used DESC, model_name ASC) AS rn FROM last
), aged AS (
    SELECT t.*, (epoch_us(p.as_of) - epoch_us(t.last_used)) / 1000000.0 AS age FROM top t, p
    WHERE rn <= 4 AND model_name IN ('linear', 'arima', 'lstm', 'xgboost', 'gru')
)
SELECT user_id, model_name, last_used,
       CASE WHEN floor(age / 86400) = 0 AND floor(age / 60) < 60 THEN floor(age / 60)::BIGINT::VARCHAR || ' minutes ago'
            WHEN floor(age / 86400) = 0 THEN floor(age / 3600)::BIGINT::VARCHAR || ' hours ago'
            WHEN floor(age / 86400) = 1 THEN 'yesterday'
            WHEN floor(age / 86400) BETWEEN 2 AND 6 THEN floor(age / 86400)::BIGINT::VARCHAR || ' days ago'
            ELSE 'last week' END AS label
FROM aged
