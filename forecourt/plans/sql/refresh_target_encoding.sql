WITH earlier AS ({{target_encoding_fit}}),
fitting AS (SELECT 0 AS fit, * FROM ({{merge_advert_updates}}) WHERE is_clean),
fresh AS ({{shrunk_means}})
SELECT fresh.* EXCLUDE (fit), earlier.encoding AS previous_encoding
FROM fresh LEFT JOIN earlier ON earlier.feature = fresh.feature AND earlier.category IS NOT DISTINCT FROM fresh.category
