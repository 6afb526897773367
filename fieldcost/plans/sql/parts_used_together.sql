WITH members AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY job_id, engineer, visit_start) AS basket, part_number
    FROM {merge_part_history}
    WHERE job_id IS NOT NULL AND part_number IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY part_number) AS baskets FROM members
)
SELECT a.part_number AS part_a, b.part_number AS part_b, count(*) AS together,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT max(basket) FROM members) / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b USING (basket)
WHERE a.part_number < b.part_number
GROUP BY a.part_number, b.part_number, a.baskets, b.baskets
HAVING count(*) >= 3
