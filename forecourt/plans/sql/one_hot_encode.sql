WITH fuels AS (SELECT list(fuel ORDER BY fuel NULLS LAST) FROM (SELECT DISTINCT fuel FROM ({{clean_listings}}))),
provinces AS (
    SELECT list(province ORDER BY province NULLS LAST) FROM (SELECT DISTINCT province FROM ({{clean_listings}}))
),
asked AS (
    SELECT *, coalesce((FROM fuels), []) AS known_fuels, coalesce((FROM provinces), []) AS known_provinces
    FROM (SELECT DISTINCT update_id, fuel, province FROM advert_updates)
)
SELECT
    update_id,
    array_to_string([(known IS NOT DISTINCT FROM fuel)::INT FOR known IN known_fuels], '') AS fuel_bits,
    array_to_string([(known IS NOT DISTINCT FROM province)::INT FOR known IN known_provinces], '') AS province_bits
FROM asked
