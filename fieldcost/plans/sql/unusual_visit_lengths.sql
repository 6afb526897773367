WITH centred AS (
    SELECT row_id, engineer, job_type, job_category, on_site_seconds,
           median(on_site_seconds) OVER kind AS median_seconds
    FROM {timed_visits}
    WINDOW kind AS (PARTITION BY job_type, job_category)
    QUALIFY count(*) OVER kind >= 20
), spread AS (
    SELECT *, median(abs(on_site_seconds - median_seconds)) OVER (
                  PARTITION BY job_type, job_category
              ) AS spread_seconds
    FROM centred
)
SELECT *, (on_site_seconds - median_seconds) / spread_seconds AS score
FROM spread
WHERE spread_seconds > 0 AND abs(on_site_seconds - median_seconds) > 6 * spread_seconds
