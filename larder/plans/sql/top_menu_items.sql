SELECT user_id, rank::INTEGER AS rank, id, item_name, price, avg_daily_sales
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY popularity_score DESC NULLS LAST, id ASC) AS rank
    FROM menu_items WHERE is_active
) WHERE rank <= 4
