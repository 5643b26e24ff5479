SELECT advert_id, price, round(valuation, 2) AS valuation, price / valuation AS price_ratio, known_car
FROM ({{stock_by_served}})
