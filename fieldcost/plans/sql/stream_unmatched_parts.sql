WITH lines AS (
    SELECT row_id, c.batch_id, received_at, stripped(c.job_id) AS job_id, c.engineer,
           c.part_number, c.quantity
    FROM {clean_part_lines} c JOIN part_lines USING (row_id)
), visits AS (
    SELECT nullif(stripped(job_number), '') AS job_id, engineer, received_at
    FROM {typed_visits}
    WHERE NOT cancelled AND NOT future
)
SELECT *
FROM lines
WHERE NOT EXISTS (
    SELECT 1 FROM visits
    WHERE visits.job_id = lines.job_id AND visits.engineer = lines.engineer
      AND visits.received_at
          BETWEEN lines.received_at - INTERVAL 24 HOUR AND lines.received_at + INTERVAL 24 HOUR
)
