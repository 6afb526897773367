WITH used AS (
    SELECT engineer, part_number, min(part_description) AS part_description,
           count(DISTINCT (job_id, visit_start)) AS visits, sum(quantity)::BIGINT AS units
    FROM {merge_part_history}
    WHERE engineer IS NOT NULL AND part_number IS NOT NULL
    GROUP BY engineer, part_number
)
SELECT engineer,
       (row_number() OVER (
           PARTITION BY engineer ORDER BY visits DESC, units DESC, part_number
       ))::INT AS place,
       part_number, part_description, visits, units
FROM used
QUALIFY place <= 5
