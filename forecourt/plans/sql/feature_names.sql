WITH stock AS ({{clean_listings}}),
listed AS (
    SELECT
        unnest([1, 2, 5, 6, 7]) AS field_no, NULL AS category,
        unnest(['mark', 'model', 'age', 'mileage', 'vol_engine']) AS feature, (SELECT count(*) FROM stock) AS n
    UNION ALL
    SELECT 3, fuel, 'fuel_' || coalesce(fuel, 'nan'), count(*) FROM stock GROUP BY fuel
    UNION ALL
    SELECT 4, province, 'province_' || coalesce(province, 'nan'), count(*) FROM stock GROUP BY province
)
SELECT (row_number() OVER (ORDER BY field_no, category NULLS LAST) - 1)::INT AS feature_no, feature, n FROM listed
