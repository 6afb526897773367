SELECT p.*, count(row_id) AS visits
FROM {pay_months} p LEFT JOIN {clean_visits} ON job_travel::DATE = calendar_date
GROUP BY ALL
