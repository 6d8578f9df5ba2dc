SELECT user_id, id AS file_id, file_path, uploaded_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY uploaded_at DESC, id DESC) AS rn
    FROM uploaded_files
    WHERE status = 'processed' AND file_type IN ('csv', 'xlsx', 'xls')
) WHERE rn = 1
