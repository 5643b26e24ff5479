WITH checked AS ({{checked_requests}}), cars AS (SELECT request_id AS id, * FROM checked WHERE errors = '')
SELECT
    request_id, CASE WHEN checked.errors = '' THEN 200 ELSE 422 END AS status,
    round(valuation, 2) AS predicted_price_pln, checked.errors
FROM checked LEFT JOIN ({{served_valuations}}) USING (request_id)
