WITH ruled AS (
    SELECT *, coalesce(material_sell, 0)::DECIMAL(28, 8) AS materials,
           CASE WHEN upper(stripped(job_type)) = 'PPM' AND coalesce(total_sell, 0) = 0
                THEN 'ppm_fallback'
                WHEN upper(stripped(job_type)) = 'QUOTED' AND upper(stripped(job_number)) LIKE 'Q0%'
                THEN 'quoted_net'
                ELSE 'as_exported' END AS price_rule
    FROM {clean_visits}
), priced AS (
    SELECT *, CASE price_rule
                  WHEN 'ppm_fallback' THEN job_ref_1::DECIMAL(28, 8)
                  WHEN 'quoted_net' THEN coalesce(total_sell, 0)::DECIMAL(28, 8) - materials
                  ELSE total_sell::DECIMAL(28, 8) END AS price
    FROM ruled
)
SELECT row_id, batch_id, price_rule, material_cost, material_sell, price::DOUBLE AS total_sell,
       (coalesce(price, 0) - materials)::DOUBLE AS labour
FROM priced
