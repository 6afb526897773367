WITH lines AS (
    SELECT 'visits' AS kind, batch_id, received_at,
           [*COLUMNS(* EXCLUDE (row_id, batch_id, received_at))] AS cells
    FROM visit_rows
    UNION ALL
    SELECT 'parts', batch_id, received_at, [*COLUMNS(* EXCLUDE (row_id, batch_id, received_at))]
    FROM part_lines
), files AS (
    SELECT kind, batch_id, min(received_at) AS received_at, count(*) AS total_lines,
           list(cells ORDER BY cells) AS content
    FROM lines
    GROUP BY kind, batch_id
)
SELECT kind, batch_id,
       first_value(batch_id) OVER (
           PARTITION BY kind, content ORDER BY received_at, batch_id
       ) AS original_batch_id,
       total_lines
FROM files
QUALIFY batch_id <> original_batch_id
