WITH grid AS (
    SELECT u.id AS user_id, g.age_group FROM users u,
    (VALUES ('18-25'), ('26-35'), ('36-50'), ('51-65'), ('65+')) g(age_group)
), c AS (
    SELECT user_id, customer_age_group AS age_group, count(*) AS n FROM sales_transactions GROUP BY ALL
), rows_ AS (
    SELECT g.user_id, g.age_group, coalesce(c.n, 0)::BIGINT AS count
    FROM grid g LEFT JOIN c ON c.user_id = g.user_id AND c.age_group = g.age_group
)
SELECT user_id, age_group, count,
       CASE WHEN sum(count) OVER (PARTITION BY user_id) = 0 THEN 0
            ELSE round_even(100.0::DOUBLE * count / sum(count) OVER (PARTITION BY user_id), 0) END::BIGINT AS percent
FROM rows_
