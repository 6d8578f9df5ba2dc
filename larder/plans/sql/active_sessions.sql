WITH p AS (SELECT max(created_at) AS as_of FROM audit_logs),
logins AS (
    SELECT json_extract_string(details, '$.session') AS session, entity_id AS user_id, created_at, id,
           to_timestamp(json_extract(details, '$.expires_at')::BIGINT) AS expires_at
    FROM audit_logs, p WHERE action = 'login' AND created_at <= p.as_of
), s AS (
    SELECT session, arg_min(user_id, (created_at, id)) AS user_id, min(created_at) AS started_at,
           arg_min(expires_at, (created_at, id)) AS expires_at
    FROM logins WHERE session IS NOT NULL GROUP BY session
), r AS (
    SELECT DISTINCT json_extract_string(details, '$.session') AS session FROM audit_logs, p
    WHERE action IN ('logout', 'session_timeout') AND created_at <= p.as_of
)
SELECT s.session, s.user_id, s.started_at, s.expires_at
FROM s, p
WHERE s.session NOT IN (SELECT session FROM r WHERE session IS NOT NULL)
  AND s.expires_at > p.as_of
  AND s.user_id IN (SELECT id FROM users WHERE is_active)
