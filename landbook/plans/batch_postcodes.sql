-- Rows per batch month and exact postcode in district KESTRELFORD.
SELECT batch_month, coalesce(postcode, '') AS postcode, count(*) AS n_rows
FROM pp_monthly WHERE district = 'KESTRELFORD' GROUP BY ALL
