WITH cars AS (SELECT advert_id AS id, * FROM ({{clean_listings}})), used AS (FROM model_bundles) FROM ({{valued_cars}})
