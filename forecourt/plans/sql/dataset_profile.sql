SELECT
    (SELECT count(*) FROM adverts) AS n_raw, count(*) AS n_clean,
    count(DISTINCT mark) AS n_marks, count(DISTINCT model) AS n_models
FROM ({{clean_listings}})
