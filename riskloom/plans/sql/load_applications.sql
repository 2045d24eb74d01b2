SELECT * FROM current
