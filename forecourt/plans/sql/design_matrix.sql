WITH numbered AS (
    SELECT
        *,
        dense_rank() OVER (ORDER BY fuel NULLS LAST) AS fuel_no,
        dense_rank() OVER (ORDER BY province NULLS LAST) AS province_no
    FROM ({{clean_listings}}) JOIN ({{target_encoding_oof}}) USING (advert_id)
),
sized AS (SELECT *, max(fuel_no) OVER () AS fuels, fuels + max(province_no) OVER () AS indicators FROM numbered),
cells AS (
    SELECT
        advert_id,
        unnest([0, 1, 1 + fuel_no, 1 + fuels + province_no, 2 + indicators, 3 + indicators, 4 + indicators]) AS place,
        unnest([mark_enc, model_enc, 1, 1, age, mileage, vol_engine]) AS feature_value
    FROM sized
)
SELECT advert_id, place::INT AS feature_no, feature_value FROM cells WHERE feature_value <> 0
