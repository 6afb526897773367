WITH visits AS (
    SELECT stripped(customer_name) AS customer, nullif(stripped(job_number), '') AS job,
           engineer, time_on_site, bool_or(upper(stripped(job_type)) = 'RECALL') AS is_recall
    FROM {clean_visits}
    GROUP BY ALL
), periods AS (
    SELECT *, time_on_site::DATE - unnest(range(7))::INT AS period_start
    FROM visits
    WHERE customer <> '' AND time_on_site IS NOT NULL
)
SELECT customer AS customer_name, period_start, count(*) AS visits,
       count(*) FILTER (is_recall) AS recalls
FROM periods
GROUP BY customer, period_start
