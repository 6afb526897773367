WITH trimmed AS (
    SELECT c.*, assisting, stripped(job_number) AS job
    FROM {clean_visits} c JOIN {assign_roles} USING (row_id)
), split AS (
    SELECT *, string_split(job, '/')[1] AS family, substr(job, length(family) + 2) AS rest,
           stripped(rest) AS suffix
    FROM trimmed
), ordered AS (
    SELECT *, CASE WHEN suffix = '' THEN -1
                   WHEN regexp_full_match(suffix, '[+-]?\d{1,18}') THEN suffix::BIGINT
                   WHEN job IS NOT NULL THEN 9999 END AS family_seq
    FROM split
)
SELECT row_id, batch_id, engineer, family, family_seq,
       CASE WHEN job IS NOT NULL AND NOT assisting AND upper(stripped(job_type)) = 'RECALL'
            THEN last_value(CASE WHEN NOT assisting THEN engineer END IGNORE NULLS) OVER (
                PARTITION BY batch_id, family
                ORDER BY family_seq, engineer NULLS LAST, job_travel NULLS LAST, row_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            ) END AS engineer_recall
FROM ordered
