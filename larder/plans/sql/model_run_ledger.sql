WITH ev AS (
    SELECT entity_id AS run_id, user_id, action, created_at, id, details
    FROM audit_logs WHERE entity_type = 'model_run' AND entity_id IS NOT NULL
), s AS (
    SELECT run_id, arg_min_null(user_id, (created_at, id)) AS user_id,
           arg_min_null(json_extract_string(details, '$.model'), (created_at, id)) AS model_name,
           arg_min_null(TRY_CAST(json_extract(details, '$.file_id') AS BIGINT), (created_at, id)) AS input_file_id,
           min(created_at) AS started_at
    FROM ev WHERE action = 'forecast' GROUP BY run_id
), e AS (
    SELECT run_id, arg_max_null(action, (created_at, id)) AS action, max(created_at) AS completed_at,
           arg_max_null(TRY_CAST(json_extract(details, '$.forecast_count') AS BIGINT), (created_at, id)) AS forecast_count,
           arg_max_null(TRY_CAST(json_extract(details, '$.accuracy') AS DOUBLE), (created_at, id)) AS accuracy,
           arg_max_null(json_extract_string(details, '$.error'), (created_at, id)) AS error
    FROM ev WHERE action IN ('run_completed', 'run_failed') GROUP BY run_id
), ids AS (SELECT DISTINCT run_id FROM ev)
SELECT i.run_id, s.user_id, s.model_name, s.input_file_id,
       CASE e.action WHEN 'run_completed' THEN 'completed' WHEN 'run_failed' THEN 'failed' ELSE 'running' END AS status,
       s.started_at, e.completed_at,
       CASE WHEN e.action = 'run_completed' THEN e.forecast_count END AS forecast_count,
       CASE WHEN e.action = 'run_completed' THEN e.accuracy END AS accuracy,
       CASE WHEN e.action = 'run_failed' THEN e.error END AS error_message,
       (epoch_us(e.completed_at) - epoch_us(s.started_at)) / 1000000.0 AS duration_seconds
FROM ids i LEFT JOIN s USING (run_id) LEFT JOIN e USING (run_id)
