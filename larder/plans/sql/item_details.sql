SELECT r.meal_id, c.id IS NOT NULL AS found, c.category, c.cuisine
FROM (SELECT DISTINCT meal_id FROM demand_history WHERE meal_id IS NOT NULL) r
LEFT JOIN @@item_catalog c ON c.id = r.meal_id
