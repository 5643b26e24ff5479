WITH centred AS (
    SELECT
        mark, model, age, mileage / 10000 AS distance, log_price,
        age - avg(age) OVER pair AS a, distance - avg(distance) OVER pair AS d, log_price - avg(log_price) OVER pair AS y
    FROM ({{prepare_training_rows}})
    WINDOW pair AS (PARTITION BY mark, model)
),
fits AS (
    SELECT
        mark, model, count(*) AS n,
        (sum(a * a) + 1) * (sum(d * d) + 1) - sum(a * d) ** 2 AS determinant,
        (sum(a * y) * (sum(d * d) + 1) - sum(d * y) * sum(a * d)) / determinant AS per_year,
        (sum(d * y) * (sum(a * a) + 1) - sum(a * y) * sum(a * d)) / determinant AS per_distance,
        avg(log_price) - per_year * avg(age) - per_distance * avg(distance) AS intercept
    FROM centred
    GROUP BY mark, model
)
SELECT mark, model, n, exp(intercept) - 1 AS new_price, exp(per_year) AS yearly_factor, exp(per_distance) AS mileage_factor
FROM fits
