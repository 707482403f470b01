SELECT request_id,
       'fraud prediction amount ' || CAST(amount AS VARCHAR) || ' merchant ' || merchant AS query_text
FROM explain_requests
