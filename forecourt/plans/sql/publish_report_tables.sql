WITH cars(id, mark, model, fuel, province, age, mileage, vol_engine) AS (
    VALUES (0, 'velmora', 'tovrina', 'Diesel', 'Wierzbomorskie', 9, 140000, 1600)
),
used AS (FROM model_bundles),
stored AS (
    SELECT bundle, entry.key AS model_name, entry.value AS scores
    FROM (
        SELECT bundle, unnest(map_entries((metadata -> 'cv_all')::MAP(TEXT, JSON))) AS entry FROM model_bundles
    )
),
figures AS (
    SELECT
        bundle, model_name, coalesce(scores ->> 'mae', '0')::DOUBLE AS mae,
        coalesce(scores ->> 'mape', '0')::DOUBLE AS mape, coalesce(scores ->> 'r2', '0')::DOUBLE AS r2
    FROM stored
)
SELECT
    bundle, (row_number() OVER (PARTITION BY bundle ORDER BY mae, model_name))::INT AS place,
    model_name, mae, mape, r2, round(valuation) AS example_price
FROM ({{valued_cars}}) LEFT JOIN figures USING (bundle)
