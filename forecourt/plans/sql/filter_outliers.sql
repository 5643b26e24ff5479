SELECT advert_id, price, mileage, vol_engine, age FROM ({{clean_listings}})
