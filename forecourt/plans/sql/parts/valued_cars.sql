-- Every row of `cars`, which has a unique `id`, valued by every bundle in `used`.
WITH RECURSIVE
nodes AS (
    SELECT bundle, tree_no, weight, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true)
    FROM bundle_trees
),
encoded AS (
    SELECT
        cars.*, used.bundle, base_score,
        coalesce(of_mark.encoding, unseen_encoding) AS mark_enc,
        coalesce(of_model.encoding, unseen_encoding) AS model_enc,
        of_mark.encoding IS NOT NULL AND of_model.encoding IS NOT NULL AS known_car
    FROM (SELECT *, unnest((SELECT list(bundle) FROM used)) AS valued_by FROM cars) cars
    JOIN used ON used.bundle = valued_by
    LEFT JOIN bundle_encodings of_mark
        ON of_mark.bundle = used.bundle AND of_mark.feature = 'mark' AND of_mark.category = mark
    LEFT JOIN bundle_encodings of_model
        ON of_model.bundle = used.bundle AND of_model.feature = 'model' AND of_model.category = model
),
walk AS (
    SELECT id, bundle, tree_no, mark_enc, model_enc, fuel, province, age, mileage, vol_engine, 0 AS node
    FROM encoded JOIN bundle_trees USING (bundle)
    UNION ALL
    SELECT walk.* EXCLUDE (node), CASE WHEN CASE feature
        WHEN 'mark' THEN mark_enc WHEN 'model' THEN model_enc
        WHEN 'age' THEN age WHEN 'mileage' THEN mileage WHEN 'vol_engine' THEN vol_engine
        WHEN 'fuel_' || fuel THEN 1 WHEN 'province_' || province THEN 1 ELSE 0
    END <= threshold THEN left_child ELSE right_child END
    FROM walk JOIN nodes USING (bundle, tree_no, node)
    WHERE left_child >= 0
),
totals AS (
    SELECT id, bundle, list(weight * leaf_value ORDER BY tree_no) AS terms
    FROM walk JOIN nodes USING (bundle, tree_no, node)
    WHERE left_child < 0
    GROUP BY ALL
)
SELECT *, base_score + list_sum(terms) AS score, exp(score) - 1 AS valuation
FROM encoded JOIN totals USING (id, bundle)
