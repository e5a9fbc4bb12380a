-- Median over each month with sales and the eleven months before it, per district.
WITH s AS (
  SELECT district, price,
         CAST(substr(date_of_transfer, 1, 4) AS INTEGER) * 12 + CAST(substr(date_of_transfer, 6, 2) AS INTEGER) - 1 AS m
  FROM (SELECT DISTINCT * FROM price_paid WHERE ppd_category_type = 'A')
), t AS (SELECT DISTINCT district, m FROM s)
SELECT t.district, printf('%04d-%02d', t.m // 12, t.m % 12 + 1) AS month, count(*) AS n_sales,
       CAST(median(s.price) AS DOUBLE) AS median_price
FROM t JOIN s ON s.district = t.district AND s.m BETWEEN t.m - 11 AND t.m
GROUP BY t.district, t.m
