WITH pairs AS (
    SELECT
        log_price, unnest(['mark', 'model']) AS feature, unnest([mark, model]) AS own,
        unnest([mark_enc, model_enc]) AS out_of_fold
    FROM ({{prepare_training_rows}}) JOIN ({{target_encoding_oof}}) USING (advert_id)
)
SELECT
    pairs.feature,
    CASE WHEN n = 1 THEN '1' WHEN n < 10 THEN '2-9' WHEN n < 100 THEN '10-99' ELSE '100+' END AS size_class,
    count(DISTINCT [category]) AS n_categories,
    count(*) AS n_adverts,
    round(sqrt(avg((log_price - encoding) ** 2)), 6) AS rmse_full,
    round(sqrt(avg((log_price - out_of_fold) ** 2)), 6) AS rmse_oof
FROM pairs JOIN ({{target_encoding_fit}}) fitted ON fitted.feature = pairs.feature AND category IS NOT DISTINCT FROM own
GROUP BY ALL
