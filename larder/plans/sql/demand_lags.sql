SELECT * EXCLUDE (fill, l1, l2, l3, l7),
       CASE WHEN week IS NULL THEN fill ELSE coalesce(l1, fill) END AS demand_lag_1,
       CASE WHEN week IS NULL THEN fill ELSE coalesce(l2, fill) END AS demand_lag_2,
       CASE WHEN week IS NULL THEN fill ELSE coalesce(l3, fill) END AS demand_lag_3,
       CASE WHEN week IS NULL THEN fill ELSE coalesce(l7, fill) END AS demand_lag_7
FROM (
    SELECT *,
           coalesce(avg(demand) OVER (PARTITION BY file_id, center_id, meal_id), 150.0) AS fill,
           lag(demand, 1) OVER w AS l1, lag(demand, 2) OVER w AS l2,
           lag(demand, 3) OVER w AS l3, lag(demand, 7) OVER w AS l7
    FROM demand_history
    WINDOW w AS (PARTITION BY file_id, center_id, meal_id ORDER BY week ASC NULLS LAST, file_id ASC NULLS FIRST, user_id ASC NULLS FIRST, center_id ASC NULLS FIRST, meal_id ASC NULLS FIRST, checkout_price ASC NULLS FIRST, base_price ASC NULLS FIRST, emailer_for_promotion ASC NULLS FIRST, homepage_featured ASC NULLS FIRST, date ASC NULLS FIRST, demand ASC NULLS FIRST)
)
