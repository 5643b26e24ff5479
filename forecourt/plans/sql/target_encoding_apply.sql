WITH fitted AS ({{target_encoding_fit}}), overall AS (SELECT avg(ln(1 + price)) FROM ({{clean_listings}}))
SELECT
    update_id,
    coalesce(of_mark.encoding, (FROM overall)) AS mark_enc,
    coalesce(of_model.encoding, (FROM overall)) AS model_enc,
    of_mark.n IS NOT NULL AS mark_seen,
    of_model.n IS NOT NULL AS model_seen
FROM (SELECT DISTINCT update_id, mark, model FROM advert_updates)
LEFT JOIN fitted of_mark ON of_mark.feature = 'mark' AND of_mark.category IS NOT DISTINCT FROM mark
LEFT JOIN fitted of_model ON of_model.feature = 'model' AND of_model.category IS NOT DISTINCT FROM model
