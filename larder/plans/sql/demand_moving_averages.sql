SELECT * EXCLUDE (fill, c3, a3, c7, a7),
       CASE WHEN week IS NULL OR c3 < 3 THEN fill ELSE a3 END AS demand_ma_3,
       CASE WHEN week IS NULL OR c7 < 7 THEN fill ELSE a7 END AS demand_ma_7
FROM (
    SELECT *,
           coalesce(avg(demand) OVER (PARTITION BY file_id, center_id, meal_id), 150.0) AS fill,
           count(demand) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS c3,
           avg(demand) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS a3,
           count(demand) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS c7,
           avg(demand) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS a7
    FROM demand_history
    WINDOW w AS (PARTITION BY file_id, center_id, meal_id ORDER BY week ASC NULLS LAST, file_id ASC NULLS FIRST, user_id ASC NULLS FIRST, center_id ASC NULLS FIRST, meal_id ASC NULLS FIRST, checkout_price ASC NULLS FIRST, base_price ASC NULLS FIRST, emailer_for_promotion ASC NULLS FIRST, homepage_featured ASC NULLS FIRST, date ASC NULLS FIRST, demand ASC NULLS FIRST)
)
