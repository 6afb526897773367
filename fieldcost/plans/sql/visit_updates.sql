-- The lines that are not future, with tidy text.
SELECT row_id, received_at, nullif(stripped(job_number), '') AS job_number,
       nullif(stripped(quote_number), '') AS quote_number,
       nullif(stripped(customer_order_number), '') AS customer_order_number,
       upper(nullif(stripped(job_type), '')) AS job_type, nullif(stripped(status), '') AS status,
       upper(nullif(stripped(job_category), '')) AS job_category,
       nullif(stripped(customer_name), '') AS customer_name,
       nullif(stripped(site_name), '') AS site_name,
       engineer, job_travel, time_on_site, time_off_site, home_time,
       material_cost, material_sell, total_sell, job_ref_1
FROM {typed_visits}
WHERE NOT future
