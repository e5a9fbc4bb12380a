-- Distinct rows per year and district partition.
SELECT substr(date_of_transfer, 1, 4) AS year, district, count(*) AS n_rows
FROM (SELECT DISTINCT * FROM price_paid) GROUP BY ALL
