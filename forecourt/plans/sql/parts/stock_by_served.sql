WITH cars AS (SELECT advert_id AS id, * FROM ({{clean_listings}})) FROM ({{served_valuations}})
