WITH points AS (
    SELECT price, unnest(['age', 'mileage', 'vol_engine']) AS feature, unnest([age, mileage, vol_engine]) AS x
    FROM ({{clean_listings}})
),
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY feature ORDER BY x) + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS x_rank,
        rank() OVER (PARTITION BY feature ORDER BY price)
            + (count(*) OVER (PARTITION BY feature, price) - 1) / 2 AS price_rank
    FROM points
)
SELECT
    feature, count(x) AS n,
    nullif(corr(x, price), 'NaN') AS pearson_price,
    nullif(corr(x, ln(1 + price)), 'NaN') AS pearson_log_price,
    nullif(corr(x_rank, price_rank), 'NaN') AS spearman
FROM (SELECT unnest(['age', 'mileage', 'vol_engine']) AS feature) LEFT JOIN ranked USING (feature)
GROUP BY feature
