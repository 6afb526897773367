SELECT row_id, batch_id, engineer, business_date,
       is_assistant IS TRUE AND (business_date >= promoted_on) IS NOT TRUE AS assisting,
       CASE WHEN business_date >= promoted_on THEN 'Engineer'
            WHEN business_date < promoted_on THEN 'Assistant'
            ELSE coalesce(base_role, 'Unknown') END AS role,
       CASE WHEN is_night THEN 'Night' ELSE 'Day' END AS shift_type
FROM {assign_shifts}
LEFT JOIN {load_policy} ON worker = engineer
