-- Count and value for every subset of district, type, new-build flag and tenure.
SELECT district, property_type, old_new, duration, count(*) AS n_sales, sum(price) AS total_price
FROM (SELECT DISTINCT * FROM price_paid) GROUP BY CUBE (district, property_type, old_new, duration)
