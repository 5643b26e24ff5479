-- Encodings of the rows of `fitting`, separately for each value of its column `fit`.
WITH pairs AS (
    SELECT fit, unnest(['mark', 'model']) AS feature, unnest([mark, model]) AS category, ln(1 + price) AS y
    FROM fitting
),
overall AS (SELECT fit, feature, avg(y) AS mean_all, var_pop(y) AS spread_all FROM pairs GROUP BY ALL),
own AS (SELECT fit, feature, category, count(*) AS n, avg(y) AS mean, var_pop(y) AS spread FROM pairs GROUP BY ALL)
SELECT
    fit, feature, category, n,
    mean_all + coalesce(n * spread_all / nullif(n * spread_all + spread, 0), 0) * (mean - mean_all) AS encoding
FROM own JOIN overall USING (fit, feature)
