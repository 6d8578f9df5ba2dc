WITH p AS (SELECT max(transaction_date) AS as_of FROM sales_transactions)
SELECT u.id AS user_id,
       coalesce((SELECT count(DISTINCT s.id) FROM sales_transactions s, p WHERE s.user_id = u.id AND s.transaction_date = p.as_of), 0)::BIGINT AS customers_today,
       coalesce((SELECT count(*) FROM uploaded_files f WHERE f.user_id = u.id AND f.folder = 'sales'), 0)::BIGINT AS sales_files,
       coalesce((SELECT count(*) FROM menu_items m WHERE m.user_id = u.id AND m.is_active), 0)::BIGINT AS active_menu_items,
       coalesce((SELECT count(DISTINCT c.change_id) FROM stock_changes c WHERE c.user_id = u.id AND c.reason = 'waste'), 0)::BIGINT AS waste_events,
       coalesce((SELECT sum(f.file_size) FROM uploaded_files f WHERE f.user_id = u.id), 0)::BIGINT AS stored_bytes
FROM users u
