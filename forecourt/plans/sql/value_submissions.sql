WITH routed AS ({{routed_submissions}}), cars AS (SELECT submission_id AS id, * FROM routed WHERE source = 'model')
SELECT
    submission_id, source,
    CASE source WHEN 'offline' THEN {{offline_estimate}} WHEN 'model' THEN round(valuation, 2) END AS price,
    errors
FROM routed LEFT JOIN (SELECT submission_id, valuation FROM ({{served_valuations}})) USING (submission_id)
