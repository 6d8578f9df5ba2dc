WITH ids AS (
    SELECT meal_id FROM meals WHERE meal_id IS NOT NULL
    UNION
    SELECT meal_id FROM demand_history WHERE meal_id IS NOT NULL
), counts AS (
    SELECT meal_id, count(*) AS n, count(week) AS r, count(DISTINCT week) AS k
    FROM demand_history WHERE meal_id IS NOT NULL GROUP BY meal_id
)
SELECT i.meal_id,
       coalesce(c.n, 0)::BIGINT AS history_rows,
       CASE WHEN coalesce(c.n, 0) = 0 THEN 50.0
            WHEN c.r = 0 THEN 250.0
            ELSE greatest(50.0, least(300.0, 5.0 * c.r::DOUBLE / c.k::DOUBLE)) END::DOUBLE AS level
FROM ids i LEFT JOIN counts c USING (meal_id)
