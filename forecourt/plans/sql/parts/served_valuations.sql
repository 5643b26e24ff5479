WITH used AS (FROM model_bundles WHERE bundle = 'served') FROM ({{valued_cars}})
