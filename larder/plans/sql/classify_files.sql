SELECT id, user_id, original_filename,
       CASE WHEN lower(original_filename) SIMILAR TO '.*(sale|transaction|revenue).*' THEN 'sales'
            WHEN lower(original_filename) SIMILAR TO '.*(inventory|stock|supply).*' THEN 'inventory'
            WHEN lower(original_filename) SIMILAR TO '.*(customer|demo|age).*' THEN 'customers'
            WHEN lower(original_filename) SIMILAR TO '.*(report|waste|analysis).*' THEN 'reports'
            ELSE 'uploads' END AS folder_class
FROM uploaded_files
