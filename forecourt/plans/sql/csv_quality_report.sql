WITH records AS (SELECT *, well_formed AND {{plausible}} AS kept FROM ({{export_records}}))
SELECT
    file_name,
    count(well_formed) AS n_records,
    count(*) FILTER (NOT well_formed) AS n_malformed,
    count(*) FILTER (well_formed AND NOT kept) AS n_implausible,
    count(*) FILTER (kept) AS n_clean,
    count(*) FILTER (kept AND mark || model || fuel || province IS NULL) AS n_null_category
FROM (SELECT DISTINCT file_name FROM advert_lines) LEFT JOIN records USING (file_name)
GROUP BY ALL
