WITH ev AS (
    SELECT entity_id AS fid, created_at, id,
           json_extract_string(details, '$.status') AS status, json_extract_string(details, '$.message') AS message
    FROM audit_logs WHERE entity_type = 'file' AND action = 'status'
      AND json_extract_string(details, '$.status') IS NOT NULL
), last AS (
    SELECT fid, arg_max(status, (created_at, id)) AS status, arg_max_null(message, (created_at, id)) AS message,
           max(created_at) FILTER (WHERE status = 'processed') AS processed
    FROM ev GROUP BY fid
)
SELECT f.id,
       CASE WHEN l.fid IS NOT NULL THEN l.status ELSE f.status END AS status,
       CASE WHEN l.fid IS NOT NULL THEN l.message ELSE f.status_message END AS status_message,
       coalesce(l.processed, f.processed_at) AS processed_at
FROM uploaded_files f LEFT JOIN last l ON l.fid = f.id
