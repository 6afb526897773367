WITH sums AS (
    SELECT pay_month, job_type, job_category, sum(on_site_seconds) AS seconds,
           coalesce(sum(round(profit_per_job * 100)), 0)::HUGEINT AS gain,
           coalesce(sum(round(revenue * 100)), 0)::HUGEINT AS takings,
           coalesce(sum(round(material_cost * 100)), 0)::HUGEINT AS materials,
           coalesce(sum(round(row_cost * 100)), 0)::HUGEINT AS staff
    FROM {visit_ledger}
    WHERE pay_month IS NOT NULL
    GROUP BY ALL
), firm AS (
    SELECT pay_month, sum(seconds) AS seconds,
           12 * pay_month[:-4]::INT + pay_month[-2:]::INT AS number
    FROM sums GROUP BY pay_month
), sides AS (
    SELECT later.pay_month, job_type, job_category, earlier.seconds AS c, later.seconds AS d,
           sum(if(s.pay_month = later.pay_month, 0, s.seconds)) AS a, sum(s.seconds) - a AS b,
           sum(if(s.pay_month = later.pay_month, 0, gain)) AS g0, sum(gain) - g0 AS g1,
           sum(if(s.pay_month = later.pay_month, 0, takings)) AS t0, sum(takings) - t0 AS t1,
           sum(if(s.pay_month = later.pay_month, 0, materials)) AS m0, sum(materials) - m0 AS m1,
           sum(if(s.pay_month = later.pay_month, 0, staff)) AS s0, sum(staff) - s0 AS s1
    FROM firm later JOIN firm earlier ON earlier.number = later.number - 1
    JOIN sums s ON s.pay_month IN (earlier.pay_month, later.pay_month)
    GROUP BY later.pay_month, job_type, job_category, c, d
), ratios AS (
    SELECT *, least(a, b, c, d) > 0 AS timed, a * c AS ac, g0 * (d - c) AS v,
           g0 * (b * c - d * a) AS x, t1 * a - t0 * b AS p, m0 * b - m1 * a AS m, s0 * b - s1 * a AS s
    FROM sides
), effects AS (
    SELECT *, if(timed, [half_even(v, c), half_even(x, ac), half_even(p, a), half_even(m, a),
                         half_even(s, a)], [0, 0, 0, 0, 0]) AS e
    FROM ratios
)
SELECT pay_month, job_type, job_category, g0 / 100 AS previous_profit, g1 / 100 AS profit,
       e[1] / 100 AS volume_effect, e[2] / 100 AS mix_effect, e[3] / 100 AS price_effect,
       e[4] / 100 AS material_effect, e[5] / 100 AS staff_effect,
       (g1 - g0 - list_sum(e)) / 100 AS other_effect
FROM effects
