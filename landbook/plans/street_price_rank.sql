-- Streets of each outward code by median 2018-2022 category A price, dense rank.
WITH s AS (
  SELECT replace(coalesce(street, ''), ',', '') AS street, split_part(coalesce(postcode, ''), ' ', 1) AS outcode, price
  FROM (SELECT DISTINCT * FROM price_paid WHERE ppd_category_type = 'A') WHERE substr(date_of_transfer, 1, 4) BETWEEN '2018' AND '2022'
), g AS (
  SELECT outcode, street, count(*) AS n_sales, CAST(median(price) AS DOUBLE) AS median_price
  FROM s WHERE street <> '' GROUP BY ALL HAVING count(*) >= 3
)
SELECT outcode, street, n_sales, median_price,
       CAST(dense_rank() OVER (PARTITION BY outcode ORDER BY median_price DESC) AS INTEGER) AS rank
FROM g
