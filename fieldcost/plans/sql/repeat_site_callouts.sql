WITH firsts AS (
    SELECT *
    FROM {merge_visit_history}
    WHERE job_number IS NOT NULL AND time_on_site IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_number ORDER BY time_on_site, row_id) = 1
), marked AS (
    SELECT *, (time_on_site <= INTERVAL 14 DAY + lag(time_on_site) OVER (
                  PARTITION BY customer_name, site_name, job_category ORDER BY time_on_site, row_id
              )) IS NOT TRUE AS opens
    FROM firsts
    WHERE job_type IN ('REACTIVE', 'EMERGENCY', 'RECALL')
      AND customer_name IS NOT NULL AND site_name IS NOT NULL AND job_category IS NOT NULL
), runs AS (
    SELECT *, count(*) FILTER (opens) OVER (
                  PARTITION BY customer_name, site_name, job_category ORDER BY time_on_site, row_id
              ) AS run
    FROM marked
)
SELECT first(job_number ORDER BY time_on_site, row_id) AS first_job,
       customer_name, site_name, job_category, count(*) AS jobs,
       count(*) FILTER (job_type = 'RECALL') AS recalls,
       min(time_on_site) AS first_at, max(time_on_site) AS last_at
FROM runs
GROUP BY customer_name, site_name, job_category, run
HAVING count(*) > 1
