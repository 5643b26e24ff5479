WITH versions AS (FROM adverts UNION ALL BY NAME FROM advert_updates)
SELECT
    advert_id, mark, model, generation_name, year, mileage, vol_engine, fuel, city, province,
    CASE WHEN NOT isnan(price) THEN price END AS price, update_id, {{plausible}} AS is_clean
FROM versions
QUALIFY row_number() OVER (PARTITION BY advert_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
