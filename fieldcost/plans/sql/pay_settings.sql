-- The settings that a change of policy may alter, as whole numbers.
SELECT 47103 AS overhead_pence, 150 AS overtime_percent, 5 AS weekend_hours,
       11435 AS employer_basis_points
