SELECT meal_id AS id, 'Item ' || meal_id::VARCHAR AS name, category, cuisine
FROM (
    SELECT meal_id, category, cuisine,
           row_number() OVER (PARTITION BY meal_id ORDER BY category ASC NULLS FIRST, cuisine ASC NULLS FIRST) AS rn
    FROM meals WHERE meal_id IS NOT NULL
) WHERE rn = 1
