SELECT * FROM rate_changes WHERE false
