WITH grid AS (
    SELECT u.id AS user_id, f.folder FROM users u,
    (VALUES ('sales'), ('inventory'), ('customers'), ('reports')) f(folder)
), a AS (
    SELECT user_id, folder, count(*) AS n, sum(file_size) AS b FROM uploaded_files GROUP BY ALL
)
SELECT g.user_id, g.folder, coalesce(a.n, 0)::BIGINT AS file_count, coalesce(a.b, 0)::BIGINT AS total_bytes,
       CASE WHEN coalesce(a.b, 0) = 0 THEN '0 MB'
            WHEN a.b < 1024 THEN printf('%.1f', round_even(a.b::DOUBLE, 1)) || ' Bytes'
            WHEN a.b < 1024 * 1024 THEN printf('%.1f', round_even(a.b / 1024.0, 1)) || ' KB'
            WHEN a.b < 1024 * 1024 * 1024 THEN printf('%.1f', round_even(a.b / 1048576.0, 1)) || ' MB'
            ELSE printf('%.1f', round_even(a.b / 1073741824.0, 1)) || ' GB' END AS size_label
FROM grid g LEFT JOIN a ON a.user_id = g.user_id AND a.folder = g.folder
