WITH points AS (
    SELECT mark, price, unnest(['age', 'mileage']) AS axis, unnest([age, mileage // 25000 * 25000]) AS band
    FROM ({{clean_listings}})
),
quartiles AS (
    SELECT
        mark, axis, band, count(*) AS n,
        quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS p50, quantile_cont(price, 0.75) AS p75
    FROM points
    GROUP BY ALL
)
SELECT *, p50 / first_value(p50) OVER (PARTITION BY mark, axis ORDER BY band) AS retained FROM quartiles
