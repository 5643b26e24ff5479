SELECT advert_id, mark, model, fuel, province, age, mileage, vol_engine, price FROM ({{clean_listings}})
