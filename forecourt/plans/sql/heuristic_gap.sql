WITH cars AS (SELECT submission_id AS id, * FROM ({{routed_submissions}}) WHERE n_errors = 0),
compared AS (SELECT fuel, age, valuation, {{offline_estimate}} AS estimate FROM ({{served_valuations}}))
SELECT
    fuel, age::INT // 5 * 5 AS age_from, count(*) AS n, avg(valuation) AS mean_valuation, avg(estimate) AS mean_estimate,
    100 * avg(abs(estimate - valuation) / valuation) AS mean_gap_pct, count(*) FILTER (estimate < valuation) AS n_under
FROM compared
GROUP BY ALL
