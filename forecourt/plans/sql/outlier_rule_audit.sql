WITH tested AS (
    SELECT
        advert_id, mark,
        unnest(['price', 'mileage', 'vol_engine', 'age']) AS rule_name,
        nullif(unnest([price, mileage::DOUBLE, vol_engine::DOUBLE, 2024 - year::DOUBLE]), 'NaN') AS x,
        unnest([1000, 0, 0, 0]) AS lowest,
        unnest([1000000, 1000000, 8000, 40]) AS highest
    FROM adverts
),
flagged AS (
    SELECT *, (x BETWEEN lowest AND highest) IS NOT TRUE AS fails, sum(fails::INT) OVER (PARTITION BY advert_id) AS n_failed
    FROM tested
)
SELECT
    mark, rule_name, count(*) AS n_adverts,
    count(*) FILTER (x IS NULL) AS n_missing,
    count(*) FILTER (x < lowest) AS n_below,
    count(*) FILTER (x > highest) AS n_above,
    count(*) FILTER (fails AND n_failed = 1) AS n_only
FROM flagged
GROUP BY ALL
