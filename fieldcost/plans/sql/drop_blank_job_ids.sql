SELECT * REPLACE (
    row_number() OVER (PARTITION BY batch_id ORDER BY r.line_no) AS line_no,
    stripped(job_id) AS job_id
)
FROM {parts_report} r
WHERE stripped(r.job_id) <> ''
