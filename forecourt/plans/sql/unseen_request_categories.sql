WITH asked AS (
    SELECT received_at, unnest(['mark', 'model', 'province']) AS field, unnest([mark, model, province]) AS category
    FROM ({{valid_requests}})
),
known AS (
    SELECT feature || '_' || category FROM bundle_encodings WHERE bundle = 'served'
    UNION ALL
    SELECT unnest(feature_names) FROM model_bundles WHERE bundle = 'served'
)
SELECT field, category, count(*) AS n_requests, min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM asked
WHERE field || '_' || category NOT IN (FROM known)
GROUP BY ALL
