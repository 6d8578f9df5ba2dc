SELECT meal_id,
       sum(predicted_demand)::BIGINT AS total_demand,
       trunc(sum(predicted_demand)::DOUBLE / 7.0)::BIGINT AS avg_daily_demand,
       max(predicted_demand)::BIGINT AS max_demand,
       min(predicted_demand)::BIGINT AS min_demand,
       arg_min(date, (-predicted_demand, date)) AS peak_date,
       arg_min(day, (-predicted_demand, date)) AS peak_day,
       coalesce(trunc(avg(predicted_demand) FILTER (WHERE is_weekend))::BIGINT, 0) AS weekend_avg,
       coalesce(trunc(avg(predicted_demand) FILTER (WHERE NOT is_weekend))::BIGINT, 0) AS weekday_avg
FROM @@item_forecast f
GROUP BY meal_id
