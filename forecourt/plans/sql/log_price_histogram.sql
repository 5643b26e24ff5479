SELECT * EXCLUDE (measure) FROM ({{explore_adverts}}) WHERE measure = 'log_price'
