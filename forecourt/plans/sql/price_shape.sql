WITH points AS (
    SELECT unnest(['price', 'log_price']) AS measure, unnest([price, ln(1 + price)]) AS x FROM ({{clean_listings}})
),
centred AS (SELECT *, x - avg(x) OVER (PARTITION BY measure) AS d FROM points)
SELECT
    measure, count(*) AS n, avg(x) AS mean_value, median(x) AS median_value, stddev_pop(x) AS std_dev,
    CASE WHEN min(x) < max(x) THEN avg(d ** 3) / avg(d ** 2) ** 1.5 END AS skew,
    CASE WHEN min(x) < max(x) THEN avg(d ** 4) / avg(d ** 2) ** 2 - 3 END AS excess_kurtosis
FROM centred
GROUP BY measure
