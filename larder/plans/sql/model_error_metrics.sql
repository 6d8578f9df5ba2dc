SELECT user_id, model_name, count(actual_demand)::BIGINT AS n,
       avg(percentage_error) AS mape,
       sqrt(avg((predicted_demand - actual_demand) ^ 2)) AS rmse,
       CASE WHEN var_pop(actual_demand) * count(actual_demand) <> 0
            THEN 1.0 - sum((predicted_demand - actual_demand) ^ 2) / (var_pop(actual_demand) * count(actual_demand)) END AS r2
FROM @@forecast_accuracy x
GROUP BY user_id, model_name
