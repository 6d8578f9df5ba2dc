SELECT f.id AS forecast_id, a.id AS actual_id, f.user_id, f.model_name, f.forecast_date,
       f.predicted_demand, a.actual_demand,
       abs(f.predicted_demand - a.actual_demand) AS absolute_error,
       abs(f.predicted_demand - a.actual_demand) / nullif(a.actual_demand, 0) * 100.0 AS percentage_error
FROM forecasts f LEFT JOIN actuals a ON a.user_id = f.user_id AND a.actual_date = f.forecast_date
