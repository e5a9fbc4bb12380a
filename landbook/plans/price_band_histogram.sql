-- Share of category A sales per fixed price band, per district and year.
WITH s AS (
  SELECT district, substr(date_of_transfer, 1, 4) AS year,
         CASE WHEN price >= 1000000 THEN '>=1m' WHEN price >= 500000 THEN '500k-1m'
              WHEN price >= 300000 THEN '300k-500k' WHEN price >= 200000 THEN '200k-300k'
              WHEN price >= 100000 THEN '100k-200k' ELSE '<100k' END AS band
  FROM (SELECT DISTINCT * FROM price_paid WHERE ppd_category_type = 'A')
), c AS (SELECT district, year, band, count(*) AS n_sales FROM s GROUP BY ALL)
SELECT district, year, band, n_sales, n_sales / sum(n_sales) OVER (PARTITION BY district, year) AS share
FROM c
