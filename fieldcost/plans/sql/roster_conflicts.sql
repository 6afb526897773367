WITH changes AS (
    SELECT DISTINCT stripped(worker) AS name, effective_on,
           if(isfinite(weekday_rate), weekday_rate, NULL) AS on_weekdays,
           if(isfinite(weekend_rate), weekend_rate, NULL) AS on_weekends
    FROM {rate_changes}
    WHERE name <> ''
), judged AS (
    SELECT worker, unnest([
        if(entries > 1, 'entered_twice', NULL),
        if(promoted_on IS NOT NULL AND NOT is_assistant, 'promoted_but_never_assistant', NULL),
        if(is_subcontractor AND (is_ten_hour OR is_on_site_pay OR is_management),
           'subcontractor_on_employee_terms', NULL),
        if(is_special_overhead AND is_zero_overhead, 'special_and_zero_overhead', NULL)
    ]) AS conflict
    FROM {load_policy}
)
SELECT * FROM judged WHERE conflict IS NOT NULL
UNION
SELECT worker, if(period_no = 0, 'no_base_rate', 'change_leaves_no_rate')
FROM {rate_periods} period JOIN {load_policy} USING (worker)
WHERE base_role NOT IN ('Office', 'Sub Contractors')
  AND (period.weekday_rate <= 0 OR period.weekend_rate <= 0)
UNION
SELECT name, 'change_for_unlisted_name' FROM changes ANTI JOIN {load_policy} ON name = worker
UNION
SELECT name, 'changes_disagree' FROM changes GROUP BY name, effective_on HAVING count(*) > 1
