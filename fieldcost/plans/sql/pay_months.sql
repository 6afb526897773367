-- The pay period of every date from the first to the last day of travel.
WITH span AS (
    SELECT min(job_travel)::DATE AS first_day, max(job_travel)::DATE AS last_day FROM {clean_visits}
), days AS (
    SELECT first_day, last_day, first_day + unnest(range(-70, last_day - first_day + 70))::INT AS day
    FROM span
), closes AS (
    SELECT strftime(day, '%Y-%m') AS pay_month, max(day) AS period_end
    FROM days
    WHERE isodow(day) = 1 AND month(day + 2) = month(day)
    GROUP BY 1
), periods AS (
    SELECT pay_month, lag(period_end) OVER (ORDER BY period_end) + 1 AS period_start, period_end
    FROM closes
)
SELECT day AS calendar_date, periods.*
FROM days JOIN periods ON day BETWEEN period_start AND period_end
WHERE day BETWEEN first_day AND last_day
