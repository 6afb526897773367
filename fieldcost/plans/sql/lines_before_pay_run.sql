SELECT * FROM visit_rows WHERE received_at < TIMESTAMP '2026-01-05'
