SELECT mark, model, year, mileage, vol_engine, fuel, province, price FROM ({{clean_listings}}) ORDER BY advert_id LIMIT 5
