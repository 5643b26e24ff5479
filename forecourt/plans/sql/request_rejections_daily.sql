WITH dated AS (
    SELECT received_at::DATE AS request_day, errors, count(*) OVER (PARTITION BY request_day) AS n_requests
    FROM ({{checked_requests}})
),
entries AS (SELECT *, unnest(string_split(errors, '; ')) AS entry FROM dated WHERE errors <> '')
SELECT
    request_day, split_part(entry, ':', 1) AS field, split_part(entry, ':', 2) AS reason,
    count(*) AS n_failing, n_requests, count(*) / n_requests AS failing_share
FROM entries
GROUP BY request_day, entry, n_requests
