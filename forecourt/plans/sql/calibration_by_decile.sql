WITH rounded AS (SELECT advert_id, price, round(valuation, 2) AS valuation FROM ({{stock_by_served}})),
placed AS (
    SELECT *, 10 * (row_number() OVER (ORDER BY valuation, advert_id) - 1) // count(*) OVER () AS tenth FROM rounded
)
SELECT
    (tenth + 1)::INT AS decile, count(*) AS n, min(valuation) AS min_valuation, max(valuation) AS max_valuation,
    avg(valuation) AS mean_valuation, avg(price) AS mean_price, count(*) FILTER (price > valuation) AS n_above
FROM placed
GROUP BY tenth
