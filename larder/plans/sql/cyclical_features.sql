SELECT * EXCLUDE (d),
       sin(2 * pi() * week(d) / 52.0) AS week_sin, cos(2 * pi() * week(d) / 52.0) AS week_cos,
       sin(2 * pi() * month(d) / 12.0) AS month_sin, cos(2 * pi() * month(d) / 12.0) AS month_cos
FROM (SELECT *, coalesce(date, (SELECT max(date) FROM demand_history)) AS d FROM demand_history)
