-- Every exported time text that can be read, with its value.
WITH texts AS (
    SELECT unnest([job_travel, time_on_site, time_off_site, home_time]) AS text FROM visit_rows
    UNION
    SELECT unnest([visit_start_date, visit_end_date]) FROM part_lines
), trimmed AS (
    SELECT text, stripped(text) AS bare FROM texts
)
SELECT text, try_strptime(bare, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y']) AS moment
FROM trimmed
WHERE regexp_full_match(bare, '\d\d?/\d\d?/\d{4}( ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?')
  AND bare NOT LIKE '%/0000%'
