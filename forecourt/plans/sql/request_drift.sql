WITH asked AS (SELECT date_trunc('month', received_at)::DATE AS month_start, * FROM ({{valid_requests}})),
stock AS ({{clean_listings}}),
months AS (SELECT month_start, count(*) AS n_requests FROM asked GROUP BY ALL),
advertised AS (SELECT feature, bucket, count(*) AS n FROM (SELECT {{feature_buckets}} FROM stock) GROUP BY ALL),
shares AS (
    SELECT month_start, {{feature_buckets}}, 1 / n_requests AS share FROM asked JOIN months USING (month_start)
    UNION ALL
    SELECT unnest((SELECT list(month_start) FROM months)), feature, bucket, -n / (SELECT count(*) FROM stock)
    FROM advertised
),
gaps AS (SELECT month_start, feature, abs(sum(share)) AS gap FROM shares GROUP BY month_start, feature, bucket)
SELECT month_start, feature, n_requests, CASE WHEN EXISTS (FROM stock) THEN sum(gap) / 2 END AS distance
FROM gaps JOIN months USING (month_start)
GROUP BY month_start, feature, n_requests
