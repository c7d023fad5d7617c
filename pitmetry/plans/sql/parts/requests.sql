SELECT DISTINCT * FROM change_requests
