SELECT
    tidy.*, 2024 - tidy.year AS age, submitted_at,
    CASE
        WHEN n_errors > 0 THEN 'rejected'
        WHEN service_up IS NOT TRUE THEN 'offline'
        WHEN length(tidy.province) > 60 THEN 'rejected'
        ELSE 'model'
    END AS source,
    n_errors,
    CASE WHEN n_errors = 0 AND source = 'rejected' THEN 'province:length' ELSE errors END AS errors
FROM ({{normalize_submissions}}) tidy
JOIN ({{validate_submissions}}) USING (submission_id)
JOIN form_submissions USING (submission_id)
