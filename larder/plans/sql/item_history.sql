SELECT * FROM demand_history
WHERE meal_id IN (SELECT meal_id FROM meals WHERE meal_id IS NOT NULL)
