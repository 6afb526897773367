WITH readable AS (
    SELECT file_name, list(text) FILTER (record_no = 0) AS header, max(record_no) AS records
    FROM {export_cells}
    GROUP BY file_name
)
SELECT file_name, if(lower(file_name) LIKE '%required%', 'parts', 'visits') AS kind,
       CASE WHEN lower(file_name) NOT LIKE '%.csv' THEN 'ignored'
            WHEN header IS NULL THEN 'unreadable'
            WHEN kind = 'parts' THEN 'accepted'
            WHEN NOT header @> ['Engineer', 'Job Travel'] THEN 'rejected'
            WHEN NOT header @> ['Home Time', 'Material Cost', 'Material Sell'] THEN 'no_shifts'
            WHEN NOT header @> ['Time on Site', 'Time off Site'] THEN 'rejected'
            ELSE 'accepted' END AS verdict,
       CASE WHEN header IS NULL THEN NULL WHEN kind = 'parts' THEN '' ELSE coalesce(array_to_string([
           name FOR name IN ['Engineer', 'Job Travel', 'Home Time', 'Material Cost', 'Material Sell',
                             'Time on Site', 'Time off Site'] IF NOT list_contains(header, name)
       ], ','), '') END AS missing_headers,
       records
FROM inbox_files LEFT JOIN readable USING (file_name)
