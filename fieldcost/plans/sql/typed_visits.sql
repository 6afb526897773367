-- Every visit line with its times and amounts read, and whether it is cancelled or future.
SELECT v.row_id, v.batch_id, v.received_at, v.job_number, v.quote_number, v.customer_order_number,
       v.job_type, v.status, v.job_category, v.customer_name, v.site_name,
       nullif(stripped(v.engineer), '') AS engineer,
       coalesce(travel.moment, arrival.moment) AS job_travel,
       arrival.moment AS time_on_site, departure.moment AS time_off_site, home.moment AS home_time,
       cost.amount::DOUBLE AS material_cost, sell.amount::DOUBLE AS material_sell,
       total.amount::DOUBLE AS total_sell, agreed.amount::DOUBLE AS job_ref_1,
       travel.moment AS own_travel,
       coalesce(upper(stripped(v.status)) = 'CANCELLED', false) AS cancelled,
       coalesce(
           greatest(travel.moment, arrival.moment, departure.moment, home.moment)::DATE
               > v.received_at::DATE,
           false
       ) AS future
FROM {visit_rows} v
LEFT JOIN {readable_times} travel ON travel.text = v.job_travel
LEFT JOIN {readable_times} arrival ON arrival.text = v.time_on_site
LEFT JOIN {readable_times} departure ON departure.text = v.time_off_site
LEFT JOIN {readable_times} home ON home.text = v.home_time
LEFT JOIN {readable_amounts} cost ON cost.text = v.material_cost
LEFT JOIN {readable_amounts} sell ON sell.text = v.material_sell
LEFT JOIN {readable_amounts} total ON total.text = v.total_sell
LEFT JOIN {readable_amounts} agreed ON agreed.text = v.job_ref_1
