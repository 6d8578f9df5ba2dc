SELECT user_id, id, status, false AS requested, status IN ('pending', 'processing') AS can_process
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY uploaded_at DESC, id DESC) AS rn FROM uploaded_files
) WHERE rn <= 100
