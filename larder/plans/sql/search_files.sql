SELECT id, original_filename, folder, status,
       regexp_replace(original_filename, '^[0-9a-fA-F]{32}_', '') AS display_name,
       CASE status WHEN 'pending' THEN 'Pending' WHEN 'processing' THEN 'Processing'
                   WHEN 'processed' THEN 'Processed' WHEN 'failed' THEN 'Failed' ELSE status END AS status_text,
       CASE WHEN file_size IS NULL THEN NULL
            WHEN file_size = 0 THEN '0 Bytes'
            WHEN file_size < 1024 THEN printf('%.1f', round_even(file_size::DOUBLE, 1)) || ' Bytes'
            WHEN file_size < 1024 * 1024 THEN printf('%.1f', round_even(file_size / 1024.0, 1)) || ' KB'
            WHEN file_size < 1024 * 1024 * 1024 THEN printf('%.1f', round_even(file_size / 1048576.0, 1)) || ' MB'
            ELSE printf('%.1f', round_even(file_size / 1073741824.0, 1)) || ' GB' END AS size_label,
       CAST(timezone('UTC', uploaded_at) AS DATE) AS upload_date
FROM uploaded_files
