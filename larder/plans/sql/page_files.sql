SELECT user_id, id, position::BIGINT AS position, total_rows::BIGINT AS total_rows, ceil(total_rows / 10.0)::BIGINT AS total_pages
FROM (
    SELECT user_id, id, row_number() OVER (PARTITION BY user_id ORDER BY uploaded_at DESC, id DESC) AS position,
           count(*) OVER (PARTITION BY user_id) AS total_rows
    FROM uploaded_files
) WHERE position BETWEEN 1 AND 10
