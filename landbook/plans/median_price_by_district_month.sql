-- Exact median price per district and month, category A, distinct rows.
SELECT district, substr(date_of_transfer, 1, 7) AS month, count(*) AS n_sales,
       CAST(median(price) AS DOUBLE) AS median_price
FROM (SELECT DISTINCT * FROM price_paid WHERE ppd_category_type = 'A') GROUP BY ALL
