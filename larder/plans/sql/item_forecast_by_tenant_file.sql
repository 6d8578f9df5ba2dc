WITH RECURSIVE levels AS (
    SELECT user_id, file_id, meal_id,
           CASE WHEN count(week) = 0 THEN 250.0
                ELSE greatest(50.0, least(300.0, 5.0 * count(week)::DOUBLE / count(DISTINCT week)::DOUBLE)) END::DOUBLE AS level
    FROM demand_history WHERE meal_id IS NOT NULL GROUP BY ALL
), asked AS (
    SELECT l.*, coalesce(z.days_ahead, 7) AS h, (SELECT max(date) FROM demand_history) AS as_of
    FROM levels l LEFT JOIN forecast_horizons z USING (user_id)
), steps(user_id, file_id, meal_id, h, as_of, i, level, p) AS (
    SELECT user_id, file_id, meal_id, h, as_of, 0, level, NULL::BIGINT FROM asked WHERE h BETWEEN 1 AND 30
    UNION ALL
    SELECT user_id, file_id, meal_id, h, as_of, i + 1, level * 0.7::DOUBLE + p_new::DOUBLE * 0.3::DOUBLE, p_new
    FROM (
        SELECT *, least(500, greatest(20, trunc(
                   level * (CASE WHEN isodow(as_of + i + 1) >= 6 THEN 1.3::DOUBLE ELSE 1.0::DOUBLE END)
                   * ([0.85, 0.90, 0.95, 0.95, 1.0, 1.15, 1.20]::DOUBLE[])[isodow(as_of + i + 1)]
                   * ([1.0, 1.0, 1.1, 1.2, 1.1, 1.0, 1.0, 1.0, 1.0, 1.1, 1.2, 1.3]::DOUBLE[])[month(as_of + i + 1)]
                   * (0.92::DOUBLE + (((meal_id * (i + 2)) % 17 + 17) % 17)::DOUBLE / 100.0::DOUBLE))::BIGINT)) AS p_new
        FROM steps WHERE i < h
    )
)
SELECT user_id, file_id, meal_id, (as_of + i)::DATE AS date, p AS predicted_demand,
       greatest(0, p - trunc(p * 0.15::DOUBLE)::BIGINT) AS confidence_lower,
       p + trunc(p * 0.15::DOUBLE)::BIGINT AS confidence_upper
FROM steps WHERE i >= 1
