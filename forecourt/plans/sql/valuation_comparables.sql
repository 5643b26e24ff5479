WITH cars AS (SELECT request_id AS id, * FROM ({{valid_requests}})),
matches AS (
    SELECT request_id, advert_id, price, abs(stock.mileage - cars.mileage) AS mileage_gap
    FROM cars LEFT JOIN ({{clean_listings}}) AS stock USING (mark, model, fuel, age)
)
SELECT
    request_id, row_number() OVER (PARTITION BY request_id ORDER BY mileage_gap, advert_id)::INT AS place, valuation,
    count(advert_id) OVER (PARTITION BY request_id) AS n_matches, advert_id, price, mileage_gap
FROM matches JOIN ({{served_valuations}}) USING (request_id)
QUALIFY place <= 5
