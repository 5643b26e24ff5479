SELECT request_id, errors = '' AS valid, errors FROM ({{checked_requests}})
