WITH settings AS (
    SELECT *, 'age' AS field, unnest(range(0, 41, 5)) AS set_to FROM ({{select_features}})
    UNION ALL
    SELECT *, 'mileage', unnest(range(0, 400001, 100000)) FROM ({{select_features}})
),
cars AS MATERIALIZED (
    SELECT row_number() OVER () AS id, * REPLACE (
        CASE WHEN field = 'age' THEN set_to ELSE age END AS age,
        CASE WHEN field = 'mileage' THEN set_to ELSE mileage END AS mileage
    )
    FROM settings
),
means AS (SELECT field, set_to, count(*) AS n, avg(valuation) AS mean_valuation FROM ({{served_valuations}}) GROUP BY ALL)
SELECT *, mean_valuation / first_value(mean_valuation) OVER (PARTITION BY field ORDER BY set_to) AS share_of_new FROM means
