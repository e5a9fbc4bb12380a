-- Each feed record once with its earliest arrival.
SELECT * FROM (SELECT * EXCLUDE (received_at), min(received_at) AS received_at FROM pp_monthly GROUP BY ALL)
