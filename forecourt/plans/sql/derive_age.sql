SELECT advert_id, year, try(2024 - year) AS age FROM adverts
