SELECT batch_id, count(*) AS visits, count(on_site_hours) AS shifts,
       count(engineer_recall) AS recalls, sum(round(total_pay * 100)) / 100 AS total_pay,
       sum(round(total_profit * 100)) / 100 AS total_profit, sum(bonus)::BIGINT AS bonus
FROM {visit_report}
GROUP BY batch_id
