WITH documents AS (
    SELECT DISTINCT
        request_id, received_at,
        CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc
    FROM valuation_requests
),
rules(place, field, lowest, highest) AS (VALUES
    (1, 'mark', 0, 40), (2, 'model', 0, 60), (3, 'fuel', NULL, NULL), (4, 'province', 0, 60),
    (5, 'year', 1984, 2024), (6, 'mileage', 0, 1000000), (7, 'vol_engine', 0, 8000)
),
fields AS (
    SELECT *, json_type(doc, '$.' || field) AS kind, doc ->> ('$.' || field) AS text, try_cast(text AS DOUBLE) AS number
    FROM (SELECT *, unnest(range(1, 8)) AS place FROM documents) JOIN rules USING (place)
),
verdicts AS (
    SELECT request_id, received_at, doc, list(text ORDER BY place) AS f, string_agg(field || ':' || CASE
        WHEN kind IS NULL THEN 'missing'
        WHEN place <= 4 THEN CASE
            WHEN kind <> 'VARCHAR' THEN 'type'
            WHEN length(text) > highest THEN 'length'
            WHEN field = 'fuel' AND text NOT IN ('CNG', 'Diesel', 'Electric', 'Gasoline', 'Hybrid', 'LPG') THEN 'unknown'
        END
        WHEN kind NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') OR number <> floor(number) THEN 'type'
        WHEN kind = 'VARCHAR' AND NOT regexp_full_match(text, ' *[+-]?\d+(\.0+)? *') THEN 'type'
        WHEN number NOT BETWEEN lowest AND highest THEN 'range'
    END, '; ' ORDER BY place) AS found
    FROM fields
    GROUP BY ALL
)
SELECT
    request_id, received_at, f[1] AS mark, f[2] AS model, f[3] AS fuel, f[4] AS province,
    try_cast(2024 - try_cast(f[5] AS DOUBLE) AS BIGINT) AS age,
    try_cast(try_cast(f[6] AS DOUBLE) AS BIGINT) AS mileage,
    try_cast(try_cast(f[7] AS DOUBLE) AS BIGINT) AS vol_engine,
    CASE WHEN doc IS NULL THEN 'body:malformed' ELSE coalesce(found, '') END AS errors
FROM verdicts
