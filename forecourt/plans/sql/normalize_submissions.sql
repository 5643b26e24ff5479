WITH stripped AS (
    SELECT submission_id, [
        regexp_replace(coalesce(typed, ''), '^[\t-\r\p{Z}\x{FEFF}]+|[\t-\r\p{Z}\x{FEFF}]+$', '', 'g')
        FOR typed IN [mark, model, fuel, province, year, mileage, vol_engine]
    ] AS f
    FROM form_submissions
),
parsed AS (
    SELECT *, [
        CASE WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(x AS DOUBLE))
        THEN try_cast(x AS DOUBLE) END
        FOR x IN f[5:7]
    ] AS numbers
    FROM stripped
)
SELECT
    submission_id, f[1] AS mark, f[2] AS model, f[3] AS fuel, f[4] AS province,
    numbers[1] AS year, numbers[2] AS mileage, numbers[3] AS vol_engine
FROM parsed
