WITH ev AS (
    SELECT entity_id AS acct, created_at, id, unnest(json_keys(details)) AS field, details
    FROM audit_logs WHERE entity_type = 'user' AND action = 'update_profile' AND entity_id IS NOT NULL
), fv AS (
    SELECT acct, created_at, id, field, json_extract_string(details, '$."' || field || '"') AS value FROM ev
    WHERE field IN ('first_name', 'last_name', 'phone', 'restaurant_name', 'restaurant_type', 'cuisine_type', 'location',
                    'daily_customers', 'seating_capacity', 'plan', 'theme_preference', 'email_verified')
), latest AS (
    SELECT acct, field, arg_max(value, (created_at, id)) AS value, max(created_at) AS ts FROM fv GROUP BY acct, field
), p AS (
    SELECT acct,
           bool_or(field = 'phone') AS has_phone, max(value) FILTER (WHERE field = 'phone') AS phone,
           bool_or(field = 'theme_preference') AS has_theme, max(value) FILTER (WHERE field = 'theme_preference') AS theme,
           bool_or(field = 'restaurant_name') AS has_rn, max(value) FILTER (WHERE field = 'restaurant_name') AS rn,
           bool_or(field = 'location') AS has_loc, max(value) FILTER (WHERE field = 'location') AS loc,
           bool_or(field = 'daily_customers') AS has_dc, max(value) FILTER (WHERE field = 'daily_customers') AS dc,
           bool_or(field = 'plan') AS has_plan, max(value) FILTER (WHERE field = 'plan') AS plan,
           max(ts) AS updated
    FROM latest GROUP BY acct
), lg AS (
    SELECT entity_id AS acct, max(created_at) AS login FROM audit_logs
    WHERE entity_type = 'user' AND action = 'login' AND entity_id IS NOT NULL GROUP BY entity_id
)
SELECT u.id,
       CASE WHEN p.has_phone THEN p.phone ELSE u.phone END AS phone,
       CASE WHEN p.has_theme THEN p.theme ELSE u.theme_preference END AS theme_preference,
       CASE WHEN p.has_rn THEN p.rn ELSE u.restaurant_name END AS restaurant_name,
       CASE WHEN p.has_loc THEN p.loc ELSE u.location END AS location,
       CASE WHEN p.has_dc THEN TRY_CAST(p.dc AS BIGINT) ELSE u.daily_customers END AS daily_customers,
       CASE WHEN p.has_plan THEN p.plan ELSE u.plan END AS plan,
       CASE WHEN lg.login IS NOT NULL AND (u.last_login IS NULL OR lg.login > u.last_login) THEN lg.login ELSE u.last_login END AS last_login,
       coalesce(p.updated, u.updated_at) AS updated_at
FROM users u LEFT JOIN p ON p.acct = u.id LEFT JOIN lg ON lg.acct = u.id
