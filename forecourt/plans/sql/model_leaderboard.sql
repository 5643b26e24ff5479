WITH predictions AS (
    SELECT bundle AS model_name, price, valuation FROM ({{stock_by_each}})
    UNION ALL
    SELECT 'heuristic', price, {{offline_estimate}} FROM ({{clean_listings}})
),
measured AS (SELECT model_name, {{error_metrics}} FROM predictions GROUP BY model_name)
SELECT model_name, (row_number() OVER (ORDER BY mae, model_name))::INT AS place, n, mae, rmse, mape, r2 FROM measured
