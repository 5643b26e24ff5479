WITH cars AS (SELECT update_id AS id, * FROM ({{clean_updates}})),
months AS (
    SELECT
        mark, date_trunc('month', updated_at)::DATE AS month_start, count(*) AS n,
        exp(avg(ln(1 + price) - score)) AS price_index, median(price / valuation) AS median_ratio
    FROM ({{served_valuations}})
    GROUP BY ALL
)
SELECT months.*, months.price_index / earlier.price_index AS index_ratio
FROM months
LEFT JOIN months earlier
    ON earlier.mark IS NOT DISTINCT FROM months.mark AND earlier.month_start + INTERVAL 1 MONTH = months.month_start
