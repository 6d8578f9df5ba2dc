WITH c AS (
    SELECT id, created_at,
           regexp_replace(coalesce(first_name, ''), '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS fn,
           regexp_replace(coalesce(last_name, ''), '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS ln,
           lower(regexp_replace(coalesce(email, ''), '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS em,
           regexp_replace(coalesce(phone, ''), '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS ph,
           regexp_replace(coalesce(restaurant_name, ''), '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS rn,
           coalesce(restaurant_type, '') AS rt,
           regexp_replace(coalesce(location, ''), '^[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS loc
    FROM users
), d AS (
    SELECT *, em <> '' AND row_number() OVER (PARTITION BY em ORDER BY created_at ASC NULLS LAST, id) > 1 AS dup FROM c
), e AS (
    SELECT id, em, upper(left(fn, 1)) || upper(left(ln, 1)) AS initials,
           list_filter([
               CASE WHEN fn = '' THEN 'First name is required' END,
               CASE WHEN ln = '' THEN 'Last name is required' END,
               CASE WHEN dup THEN 'This email is already registered'
                    WHEN NOT regexp_matches(em, '^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$') THEN 'Please enter a valid email address' END,
               CASE WHEN ph <> '' AND NOT regexp_matches(regexp_replace(ph, '[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]|[-()+]', '', 'g'), '^[0-9]{8,15}$')
                    THEN 'Please enter a valid phone number' END,
               CASE WHEN rn = '' THEN 'Restaurant name is required' END,
               CASE WHEN rt = '' THEN 'Please select restaurant type' END,
               CASE WHEN loc = '' THEN 'Location is required' END
           ], lambda x: x IS NOT NULL) AS errors
    FROM d
)
SELECT id, em AS email_clean, initials, len(errors) = 0 AS valid, errors FROM e
