-- Count and price statistics per district, year and category over distinct rows.
SELECT district, substr(date_of_transfer, 1, 4) AS year, ppd_category_type, count(*) AS n_sales,
       sum(price) AS total_price, sum(price) / count(*) AS avg_price, min(price) AS min_price,
       max(price) AS max_price
FROM (SELECT DISTINCT * FROM price_paid) GROUP BY ALL
