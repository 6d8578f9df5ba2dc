WITH pred AS (
    SELECT user_id, forecast_date, arg_max(predicted_demand, (created_at, id)) AS predicted
    FROM forecasts GROUP BY user_id, forecast_date
), act AS (
    SELECT user_id, actual_date, sum(actual_demand) AS actual FROM actuals GROUP BY user_id, actual_date
)
SELECT p.user_id, p.forecast_date AS date, strftime(p.forecast_date, '%a') AS day,
       coalesce(a.actual, 0.0) AS actual, coalesce(p.predicted, 0.0) AS predicted,
       abs(coalesce(a.actual, 0.0) - coalesce(p.predicted, 0.0)) AS difference
FROM pred p LEFT JOIN act a ON a.user_id = p.user_id AND a.actual_date = p.forecast_date
