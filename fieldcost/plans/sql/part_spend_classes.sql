WITH spends AS (
    SELECT part_number, sum(quantity * (part_cost * 100)::HUGEINT) AS pence
    FROM {merge_part_history}
    WHERE part_number IS NOT NULL
    GROUP BY part_number
    HAVING pence > 0
), ranked AS (
    SELECT *, row_number() OVER ranking AS place, sum(pence) OVER ranking AS running,
           sum(pence) OVER () AS total
    FROM spends
    WINDOW ranking AS (ORDER BY pence DESC, part_number)
)
SELECT part_number, pence / 100 AS spend, place, running / total AS running_share,
       CASE WHEN 100 * (running - pence) < 80 * total THEN 'A'
            WHEN 100 * (running - pence) < 95 * total THEN 'B' ELSE 'C' END AS spend_class
FROM ranked
