SELECT * EXCLUDE (d),
       week(d)::INTEGER AS week_of_year, month(d)::INTEGER AS month, quarter(d)::INTEGER AS quarter,
       (isodow(d) - 1)::INTEGER AS day_of_week, (CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END)::INTEGER AS is_weekend
FROM (SELECT *, coalesce(date, (SELECT max(date) FROM demand_history)) AS d FROM demand_history)
