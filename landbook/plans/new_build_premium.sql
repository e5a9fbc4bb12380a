-- New-build against existing average prices per district, year and type.
SELECT district, substr(date_of_transfer, 1, 4) AS year, property_type,
       count(*) FILTER (WHERE old_new = 'Y') AS n_new, count(*) FILTER (WHERE old_new = 'N') AS n_old,
       avg(price) FILTER (WHERE old_new = 'Y') AS avg_new, avg(price) FILTER (WHERE old_new = 'N') AS avg_old,
       avg(price) FILTER (WHERE old_new = 'Y') / avg(price) FILTER (WHERE old_new = 'N') - 1 AS premium
FROM (SELECT DISTINCT * FROM price_paid WHERE ppd_category_type = 'A') GROUP BY ALL
HAVING count(*) FILTER (WHERE old_new = 'Y') > 0 AND count(*) FILTER (WHERE old_new = 'N') > 0
