WITH fitting AS (SELECT 0 AS fit, * FROM ({{clean_listings}}))
SELECT * EXCLUDE (fit) FROM ({{shrunk_means}})
