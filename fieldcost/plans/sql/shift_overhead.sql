WITH scaled AS (
    SELECT *, hourly_charge * 3600 AS dividend, (on_site_hours * 3600)::BIGINT AS seconds
    FROM {shift_rollup} JOIN {overhead_charges} USING (shift_id)
)
SELECT shift_id, batch_id, engineer, business_date, office_only,
       if(office_only, 0, flat_charge) / 100 AS overhead,
       if(office_only OR seconds <= 0, 0, half_even(dividend, seconds)) / 100 AS overhead_per_job
FROM scaled
