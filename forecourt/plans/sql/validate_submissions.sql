WITH checked AS (
    SELECT submission_id, [
        CASE WHEN mark = '' THEN 'Make is required.' WHEN length(mark) > 40 THEN 'Make is too long (max 40 characters).' END,
        CASE
            WHEN model = '' THEN 'Model is required.' WHEN length(model) > 60 THEN 'Model is too long (max 60 characters).'
        END,
        CASE WHEN fuel NOT IN ('CNG', 'Diesel', 'Electric', 'Gasoline', 'Hybrid', 'LPG') THEN 'Pick a fuel type.' END,
        CASE WHEN province = '' THEN 'Pick a province.' END,
        CASE WHEN (year = floor(year) AND year BETWEEN 1984 AND 2024) IS NOT TRUE
            THEN 'Year must be a whole number between 1984 and 2024.' END,
        CASE WHEN (mileage = floor(mileage) AND mileage BETWEEN 0 AND 1000000) IS NOT TRUE
            THEN 'Mileage must be between 0 and 1,000,000 km.' END,
        CASE WHEN (vol_engine = floor(vol_engine) AND vol_engine BETWEEN 0 AND 8000) IS NOT TRUE
            THEN 'Engine capacity must be between 0 and 8000 cm³.' END
    ] AS messages
    FROM ({{normalize_submissions}})
)
SELECT submission_id, list_count(messages)::INT AS n_errors, coalesce(array_to_string(messages, '; '), '') AS errors
FROM checked
