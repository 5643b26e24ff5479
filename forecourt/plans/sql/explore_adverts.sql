WITH points AS (
    SELECT unnest(['price', 'log_price']) AS measure, unnest([price, ln(1 + price)]) AS x FROM ({{clean_listings}})
),
ranges AS (
    SELECT measure, (min(x) = max(x))::INT / 2 AS margin, min(x) - margin AS lo, max(x) + margin AS hi
    FROM points
    GROUP BY measure
),
bins AS (
    SELECT measure, bin::INT AS bin, lo + bin * (hi - lo) / 60 AS lower_edge, lo + (bin + 1) * (hi - lo) / 60 AS upper_edge
    FROM (SELECT *, unnest(range(60)) AS bin FROM ranges)
)
SELECT bins.*, count(x) AS n
FROM bins LEFT JOIN points ON points.measure = bins.measure AND x >= lower_edge AND (x < upper_edge OR bin = 59)
GROUP BY ALL
