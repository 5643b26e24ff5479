SELECT
    submission_id, CASE WHEN n_errors = 0 THEN 'offline' ELSE 'rejected' END AS source,
    CASE WHEN n_errors = 0 THEN {{offline_estimate}} END AS price,
    errors
FROM ({{normalize_submissions}}) JOIN ({{validate_submissions}}) USING (submission_id)
