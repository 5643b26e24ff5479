SELECT * EXCLUDE (received_at, errors) FROM ({{valid_requests}})
