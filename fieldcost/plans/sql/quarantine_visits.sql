WITH judged AS (
    SELECT row_id, t.batch_id, unnest([
        if((stripped(raw.job_travel) <> '' AND t.own_travel IS NULL)
           OR (stripped(raw.time_on_site) <> '' AND t.time_on_site IS NULL)
           OR (stripped(raw.time_off_site) <> '' AND t.time_off_site IS NULL)
           OR (stripped(raw.home_time) <> '' AND t.home_time IS NULL), 'bad_time', NULL),
        if((stripped(raw.material_cost) <> '' AND t.material_cost IS NULL)
           OR (stripped(raw.material_sell) <> '' AND t.material_sell IS NULL)
           OR (stripped(raw.total_sell) <> '' AND t.total_sell IS NULL), 'bad_money', NULL),
        if(t.engineer IS NULL, 'no_engineer', NULL),
        if(coalesce(stripped(t.job_number), '') = '', 'no_job', NULL),
        if(t.job_travel IS NULL, 'undated', NULL),
        if((t.time_on_site IS NULL) <> (t.time_off_site IS NULL), 'open_visit', NULL),
        if(t.time_on_site < t.job_travel OR t.time_off_site < t.time_on_site
           OR t.home_time < t.time_off_site, 'reversed_times', NULL)
    ]) AS fault
    FROM {typed_visits} t JOIN visit_rows raw USING (row_id)
    WHERE NOT cancelled AND NOT future
)
SELECT * FROM judged WHERE fault IS NOT NULL
