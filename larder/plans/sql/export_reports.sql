UNPIVOT (
    SELECT meal_id, total_demand::VARCHAR AS total_demand, avg_daily_demand::VARCHAR AS avg_daily_demand,
           max_demand::VARCHAR AS max_demand, min_demand::VARCHAR AS min_demand, peak_day,
           strftime(peak_date, '%Y-%m-%d') AS peak_date, weekend_avg::VARCHAR AS weekend_avg, weekday_avg::VARCHAR AS weekday_avg
    FROM @@item_forecast_summary s
) ON total_demand, avg_daily_demand, max_demand, min_demand, peak_day, peak_date, weekend_avg, weekday_avg
INTO NAME metric VALUE value
