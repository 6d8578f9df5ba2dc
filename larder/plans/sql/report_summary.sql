SELECT user_id, sum(actual) AS total_actual, sum(predicted) AS total_forecast, avg(predicted) AS mean_forecast,
       arg_min(date, (-predicted, date)) AS peak_date, max(predicted) AS peak_value
FROM @@report_detail d GROUP BY user_id
