WITH scales AS (
    SELECT bundle, tree_no, CASE
        WHEN kind = 'random_forest'
        THEN sum(weight) OVER (PARTITION BY bundle) / sum(weight) OVER (PARTITION BY bundle ORDER BY tree_no)
        ELSE 1
    END AS scale
    FROM bundle_trees JOIN model_bundles USING (bundle)
),
partial AS (
    SELECT bundle, tree_no, price, base_score + scale * list_sum(terms[:tree_no + 1]) AS so_far
    FROM ({{stock_by_each}}) JOIN scales USING (bundle)
)
SELECT bundle, tree_no, avg(abs(price - (exp(so_far) - 1))) AS mae, sqrt(avg((ln(1 + price) - so_far) ** 2)) AS log_rmse
FROM partial
GROUP BY ALL
