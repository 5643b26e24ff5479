WITH segments AS (
    SELECT
        price, valuation,
        unnest(['mark', 'model', 'fuel', 'province', 'age']) AS field,
        unnest([mark, model, fuel, province, age::TEXT]) AS segment
    FROM ({{stock_by_served}})
)
SELECT field, segment, {{error_metrics}}, round(avg(price - valuation), 1) AS mean_error
FROM segments
GROUP BY field, segment
