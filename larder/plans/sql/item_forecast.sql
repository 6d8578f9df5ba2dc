WITH RECURSIVE params AS (
    SELECT max(date) AS as_of, 7 AS h FROM demand_history
), ids AS (
    SELECT meal_id FROM meals WHERE meal_id IS NOT NULL
    UNION
    SELECT meal_id FROM demand_history WHERE meal_id IS NOT NULL
), counts AS (
    SELECT meal_id, count(*) AS n, count(week) AS r, count(DISTINCT week) AS k
    FROM demand_history WHERE meal_id IS NOT NULL GROUP BY meal_id
), levels AS (
    SELECT i.meal_id,
           CASE WHEN coalesce(c.n, 0) = 0 THEN 50.0
                WHEN c.r = 0 THEN 250.0
                ELSE greatest(50.0, least(300.0, 5.0 * c.r::DOUBLE / c.k::DOUBLE)) END::DOUBLE AS level
    FROM ids i LEFT JOIN counts c USING (meal_id)
), steps(meal_id, i, level, p) AS (
    SELECT meal_id, 0, level, NULL::BIGINT FROM levels
    UNION ALL
    SELECT meal_id, i + 1, level * 0.7::DOUBLE + p_new::DOUBLE * 0.3::DOUBLE, p_new
    FROM (
        SELECT s.meal_id, s.i, s.level,
               least(500, greatest(20, trunc(
                   s.level
                   * (CASE WHEN isodow(pr.as_of + s.i + 1) >= 6 THEN 1.3::DOUBLE ELSE 1.0::DOUBLE END)
                   * ([0.85::DOUBLE, 0.90::DOUBLE, 0.95::DOUBLE, 0.95::DOUBLE, 1.0::DOUBLE, 1.15::DOUBLE, 1.20::DOUBLE][isodow(pr.as_of + s.i + 1)])
                   * ([1.0::DOUBLE, 1.0::DOUBLE, 1.1::DOUBLE, 1.2::DOUBLE, 1.1::DOUBLE, 1.0::DOUBLE, 1.0::DOUBLE, 1.0::DOUBLE, 1.0::DOUBLE, 1.1::DOUBLE, 1.2::DOUBLE, 1.3::DOUBLE][month(pr.as_of + s.i + 1)])
                   * (0.92::DOUBLE + (((s.meal_id * (s.i + 2)) % 17 + 17) % 17)::DOUBLE / 100.0::DOUBLE)
               )::BIGINT)) AS p_new
        FROM steps s, params pr WHERE s.i < pr.h
    )
)
SELECT s.meal_id,
       (pr.as_of + s.i)::DATE AS date,
       dayname(pr.as_of + s.i) AS day,
       (isodow(pr.as_of + s.i) - 1)::INTEGER AS day_of_week,
       isodow(pr.as_of + s.i) >= 6 AS is_weekend,
       s.p AS predicted_demand,
       greatest(0, s.p - trunc(s.p * 0.15::DOUBLE)::BIGINT) AS confidence_lower,
       s.p + trunc(s.p * 0.15::DOUBLE)::BIGINT AS confidence_upper,
       0.90::DOUBLE AS confidence_interval,
       week(pr.as_of + s.i)::INTEGER AS week,
       month(pr.as_of + s.i)::INTEGER AS month
FROM steps s, params pr WHERE s.i >= 1
