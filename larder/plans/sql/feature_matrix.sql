WITH base AS (
    SELECT *, coalesce(date, (SELECT max(date) FROM demand_history)) AS d,
           coalesce(avg(demand) OVER (PARTITION BY file_id, center_id, meal_id), 150.0) AS fill,
           lag(demand, 1) OVER w AS l1, lag(demand, 2) OVER w AS l2,
           lag(demand, 3) OVER w AS l3, lag(demand, 7) OVER w AS l7,
           count(demand) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS c3,
           avg(demand) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS a3,
           count(demand) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS c7,
           avg(demand) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS a7
    FROM demand_history
    WINDOW w AS (PARTITION BY file_id, center_id, meal_id ORDER BY week ASC NULLS LAST, file_id ASC NULLS FIRST, user_id ASC NULLS FIRST, center_id ASC NULLS FIRST, meal_id ASC NULLS FIRST, checkout_price ASC NULLS FIRST, base_price ASC NULLS FIRST, emailer_for_promotion ASC NULLS FIRST, homepage_featured ASC NULLS FIRST, date ASC NULLS FIRST, demand ASC NULLS FIRST)
), centers AS (
    SELECT center_id, (row_number() OVER (ORDER BY center_id) - 1) AS code
    FROM (SELECT DISTINCT center_id FROM demand_history WHERE center_id IS NOT NULL)
)
SELECT file_id, b.center_id, meal_id, week,
       [week(d)::DOUBLE, month(d)::DOUBLE, quarter(d)::DOUBLE,
        sin(2 * pi() * week(d) / 52.0), cos(2 * pi() * week(d) / 52.0),
        sin(2 * pi() * month(d) / 12.0), cos(2 * pi() * month(d) / 12.0),
        (isodow(d) - 1)::DOUBLE, (CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END)::DOUBLE,
        checkout_price, checkout_price - base_price, (checkout_price - base_price) / nullif(base_price, 0) * 100.0,
        CASE WHEN week IS NULL THEN fill ELSE coalesce(l1, fill) END,
        CASE WHEN week IS NULL THEN fill ELSE coalesce(l2, fill) END,
        CASE WHEN week IS NULL THEN fill ELSE coalesce(l3, fill) END,
        CASE WHEN week IS NULL THEN fill ELSE coalesce(l7, fill) END,
        CASE WHEN week IS NULL OR c3 < 3 THEN fill ELSE a3 END,
        CASE WHEN week IS NULL OR c7 < 7 THEN fill ELSE a7 END,
        coalesce(c.code, -1)::DOUBLE] AS features
FROM base b LEFT JOIN centers c USING (center_id)
