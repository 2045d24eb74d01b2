SELECT * FROM split
