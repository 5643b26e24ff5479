FROM ({{checked_requests}}) WHERE errors = ''
