WITH run_date AS (
    SELECT max(created_at)::DATE AS as_of FROM forecasts
), ranked AS (
    SELECT id, row_number() OVER (
        PARTITION BY user_id, model_name, forecast_date, target_type, target_item_id
        ORDER BY created_at DESC NULLS LAST, id DESC) AS place
    FROM forecasts WHERE status = 'active'
)
SELECT f.id, f.user_id,
       CASE WHEN r.id IS NULL THEN f.status WHEN r.place > 1 THEN 'superseded'
            WHEN f.forecast_date < (SELECT as_of FROM run_date) THEN 'expired' ELSE 'active' END AS status
FROM forecasts f LEFT JOIN ranked r ON r.id = f.id
