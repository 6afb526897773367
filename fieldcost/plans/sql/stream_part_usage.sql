SELECT part_number, date_trunc('week', visit_start)::DATE AS week_start,
       sum(quantity)::BIGINT AS units, sum(quantity * round(part_cost * 100)) / 100 AS spend
FROM {merge_part_history}
WHERE part_number IS NOT NULL AND visit_start IS NOT NULL
GROUP BY part_number, week_start
