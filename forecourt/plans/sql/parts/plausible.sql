coalesce(
    price BETWEEN 1000 AND 1000000 AND mileage BETWEEN 0 AND 1000000
    AND vol_engine BETWEEN 0 AND 8000 AND year BETWEEN 1984 AND 2024,
    false
)
