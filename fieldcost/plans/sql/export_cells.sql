-- Every cell of every readable CSV file, the header being record 0.
WITH texts AS (
    SELECT file_name, regexp_replace(file_text, '^\x{FEFF}', '') || chr(10) AS text,
           regexp_extract_all(text, '("([^"]|"")*")?([^",\n][^,\n]*)?[,\n]') AS found
    FROM inbox_files
    WHERE lower(file_name) LIKE '%.csv'
), tokens AS (
    -- Only a quote that is never closed belongs to no cell.
    SELECT file_name, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM texts
    WHERE array_to_string(found, '') = text
), lines AS (
    SELECT *, regexp_replace(token, '(,|\r?\n)$', '') AS written,
           count(*) FILTER (suffix(token, chr(10))) OVER (
               PARTITION BY file_name ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS line
    FROM tokens
), filled AS (
    SELECT * FROM lines QUALIFY written <> '' OR count(*) OVER (PARTITION BY file_name, line) > 1
), cells AS (
    SELECT file_name, dense_rank() OVER (PARTITION BY file_name ORDER BY line) - 1 AS record_no,
           row_number() OVER (PARTITION BY file_name, line ORDER BY place)::INTEGER AS column_no,
           replace(regexp_extract(written, '^"(([^"]|"")*)"', 1), '""', '"')
               || regexp_replace(written, '^"([^"]|"")*"', '') AS text
    FROM filled
)
SELECT * FROM cells
WINDOW file AS (PARTITION BY file_name)
QUALIFY max(column_no) OVER file = count(*) FILTER (record_no = 0) OVER file
