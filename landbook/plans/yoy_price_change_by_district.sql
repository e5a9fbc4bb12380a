-- Average category A price per district and year against the previous year.
WITH y AS (
  SELECT district, substr(date_of_transfer, 1, 4) AS year, count(*) AS n_sales, avg(price) AS avg_price
  FROM (SELECT DISTINCT * FROM price_paid WHERE ppd_category_type = 'A') GROUP BY ALL
)
SELECT a.district, a.year, a.n_sales, a.avg_price, b.avg_price AS prev_avg_price,
       a.avg_price / b.avg_price - 1 AS change
FROM y a LEFT JOIN y b ON b.district = a.district AND CAST(b.year AS INTEGER) = CAST(a.year AS INTEGER) - 1
