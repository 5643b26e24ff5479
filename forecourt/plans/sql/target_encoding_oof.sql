WITH folded AS (SELECT *, ((advert_id % 5 + 5) % 5)::INT AS fold FROM ({{clean_listings}})),
fitting AS (FROM (SELECT *, unnest(range(5)) AS fit FROM folded) WHERE fit <> fold),
fitted AS ({{shrunk_means}}),
overall AS (SELECT fit AS fold, avg(ln(1 + price)) AS mean FROM fitting GROUP BY fit)
SELECT advert_id, folded.fold, coalesce(of_mark.encoding, mean) AS mark_enc, coalesce(of_model.encoding, mean) AS model_enc
FROM folded
LEFT JOIN overall USING (fold)
LEFT JOIN fitted of_mark
    ON of_mark.fit = fold AND of_mark.feature = 'mark' AND of_mark.category IS NOT DISTINCT FROM mark
LEFT JOIN fitted of_model
    ON of_model.fit = fold AND of_model.feature = 'model' AND of_model.category IS NOT DISTINCT FROM model
