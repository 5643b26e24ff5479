WITH rounded AS (SELECT advert_id, mark, model, price, round(valuation, 2) AS valuation FROM ({{stock_by_served}}))
SELECT
    advert_id, mark, model,
    (row_number() OVER (PARTITION BY mark, model ORDER BY price / valuation, advert_id))::INT AS place,
    price, valuation, price / valuation AS price_ratio
FROM rounded
WHERE price < valuation
QUALIFY place <= 10
