WITH p AS (SELECT CAST(timezone('UTC', max(created_at)) AS DATE) AS as_of FROM forecasts),
daily AS (
    SELECT user_id, forecast_date, arg_max(predicted_demand, (created_at, id)) AS predicted
    FROM forecasts GROUP BY user_id, forecast_date
), marked AS (
    SELECT d.*, d.forecast_date BETWEEN p.as_of AND p.as_of + 7 AS in_range,
           bool_or(d.forecast_date BETWEEN p.as_of AND p.as_of + 7) OVER (PARTITION BY d.user_id) AS any_in
    FROM daily d, p
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY
              CASE WHEN any_in THEN forecast_date END ASC NULLS LAST,
              CASE WHEN NOT any_in THEN forecast_date END DESC NULLS LAST) AS rn
    FROM marked WHERE in_range OR NOT any_in
)
SELECT user_id, forecast_date, predicted, (isodow(forecast_date) % 7)::INTEGER AS day_num,
       strftime(forecast_date, '%a') AS day, any_in AS in_window
FROM ranked WHERE rn <= 7
