-- Every exported amount text that can be read, with its exact value.
WITH texts AS (
    SELECT unnest([material_cost, material_sell, total_sell, job_ref_1]) AS text FROM visit_rows
    UNION
    SELECT unnest([unit_cost, unit_sell]) FROM part_lines
), digits AS (
    SELECT text, regexp_replace(text, '[^0-9.-]', '', 'g') AS bare FROM texts
)
SELECT text, TRY_CAST(bare AS DECIMAL(28, 8)) AS amount
FROM digits
WHERE regexp_full_match(bare, '-?(\d+\.?\d*|\.\d+)')
