SELECT 50000 AS overhead_pence, 175 AS overtime_percent, 6 AS weekend_hours,
       11500 AS employer_basis_points
