count(*) AS n,
round(avg(abs(price - valuation)), 1) AS mae,
round(sqrt(avg((price - valuation) ** 2)), 1) AS rmse,
round(100 * avg(abs(price - valuation) / price), 2) AS mape,
round(CASE
    WHEN count(*) < 2 THEN NULL
    WHEN min(price) = max(price) THEN (max(abs(price - valuation)) = 0)::DOUBLE
    ELSE 1 - avg((price - valuation) ** 2) / var_pop(price)
END, 4) AS r2
