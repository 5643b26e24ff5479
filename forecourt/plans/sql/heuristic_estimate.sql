SELECT advert_id, {{offline_estimate}} AS estimate FROM adverts
