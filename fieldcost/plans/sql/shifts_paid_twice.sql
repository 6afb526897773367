SELECT engineer, business_date, count(*) FILTER (w.total_pay > 0) AS exports,
       min(batch_id) FILTER (w.total_pay > 0) AS first_batch_id,
       max(batch_id) FILTER (w.total_pay > 0) AS last_batch_id,
       sum(round(w.total_pay * 100)) / 100 AS total_pay,
       (sum(round(w.total_pay * 100)) - max(round(w.total_pay * 100))) / 100 AS excess_pay
FROM {shift_wages} w
WHERE engineer IS NOT NULL AND business_date IS NOT NULL
GROUP BY engineer, business_date
HAVING exports > 1
