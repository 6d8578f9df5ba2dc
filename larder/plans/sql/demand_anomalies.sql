SELECT *, coalesce(series_level > 0 AND demand > 8 * series_level, false) AS is_anomaly
FROM (SELECT *, median(demand) OVER (PARTITION BY file_id, center_id, meal_id) AS series_level FROM demand_history)
