WITH files AS (
    SELECT * FROM {check_export_schemas} JOIN inbox_files USING (file_name)
), known_cells AS (
    SELECT file_name, record_no, if(kind = 'parts', stripped(header_name), header_name) AS heading,
           stripped(cell) AS bare
    FROM {scan_exports} JOIN files USING (file_name)
    QUALIFY column_no = min(column_no) OVER (PARTITION BY file_name, heading)
), records AS (
    SELECT file_name,
           bool_or(heading = 'Status' AND upper(bare) = 'CANCELLED') AS cancelled,
           max(try_strptime(bare, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y'])) FILTER (
               heading IN ('Job Travel', 'Time on Site', 'Time off Site', 'Home Time')
               AND regexp_full_match(bare, '\d\d?/\d\d?/\d{4}( ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?')
           ) AS latest,
           max(TRY_CAST(trunc(TRY_CAST(bare AS DOUBLE)) AS BIGINT)) FILTER (
               heading = 'Quantity' AND regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
           ) AS quantity
    FROM known_cells
    GROUP BY file_name, record_no
), reported AS (
    SELECT file_name, sum(
               if(kind = 'parts', greatest(quantity, 1),
                  if(cancelled OR latest::DATE > modified_at::DATE, 0, 1))
           )::BIGINT AS lines
    FROM records JOIN files USING (file_name)
    GROUP BY file_name
), published AS (
    SELECT file_name, files.records AS rows_in, coalesce(lines, 0) AS rows_out,
           file_name[:-5] || strftime(modified_at, '_clean_%Y%m%d_%H%M%S') AS stem,
           row_number() OVER (PARTITION BY stem ORDER BY file_name) AS twin
    FROM files LEFT JOIN reported USING (file_name)
    WHERE verdict IN ('accepted', 'no_shifts')
)
SELECT file_name,
       CASE WHEN verdict = 'ignored' THEN 'ignored' WHEN stem IS NULL THEN 'failed'
            ELSE 'published' END AS outcome,
       stem || if(twin > 1, '_' || twin, '') || '.csv' AS report_name,
       rows_in, rows_out, rows_out AS mirror_rows
FROM files LEFT JOIN published USING (file_name)
