SELECT job_number, min(customer_name) AS customer_name, count(*) AS visits,
       sum(date_diff('second', time_on_site, time_off_site))
           FILTER (time_off_site > time_on_site) / 3600 AS on_site_hours,
       max(coalesce(material_cost, 0)) AS material_cost, max(time_off_site) AS last_off_site
FROM {merge_visit_history}
WHERE job_number IS NOT NULL AND coalesce(job_type, '') NOT IN ('RECALL', 'OFFICE VISIT')
GROUP BY job_number
HAVING on_site_hours > 0
   AND count(*) FILTER (total_sell <> 0 OR (job_type = 'PPM' AND job_ref_1 <> 0)) = 0
