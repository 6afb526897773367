-- The number on site can only peak at an arrival or at midnight.
WITH visits AS (
    SELECT engineer, time_on_site, time_off_site,
           unnest([time_on_site::DATE, time_off_site::DATE]) AS calendar_date
    FROM {timed_visits}
    WHERE engineer IS NOT NULL AND on_site_seconds <= 16 * 3600
), instants AS (
    SELECT DISTINCT calendar_date, greatest(time_on_site, calendar_date::TIMESTAMP) AS instant
    FROM visits
), covered AS (
    SELECT calendar_date, instant, engineer
    FROM instants JOIN visits USING (calendar_date)
    WHERE instant >= time_on_site AND instant < time_off_site
), peaks AS (
    SELECT calendar_date, count(DISTINCT engineer) AS peak_engineers, instant AS peak_at
    FROM covered
    GROUP BY calendar_date, instant
    QUALIFY row_number() OVER (PARTITION BY calendar_date ORDER BY peak_engineers DESC, instant) = 1
), heads AS (
    SELECT calendar_date, count(DISTINCT engineer) AS engineers FROM covered GROUP BY calendar_date
)
SELECT * FROM peaks JOIN heads USING (calendar_date)
