WITH gains AS (
    SELECT mark, sum(abs(price - valuation) * CASE bundle WHEN 'served' THEN 1 WHEN 'candidate' THEN -1 END) AS gain
    FROM ({{stock_by_each}})
    GROUP BY advert_id, mark
)
SELECT
    grouping(mark) = 1 AS is_total, mark, count(*) AS n, count(*) FILTER (gain > 0) AS n_better,
    avg(gain) AS mean_gain, stddev_samp(gain) / sqrt(n) AS standard_error,
    coalesce(mean_gain > 1.96 * standard_error, false) AS clearly_better
FROM gains
GROUP BY ROLLUP (mark)
HAVING n > 0
