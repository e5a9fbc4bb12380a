-- Share of category B sales per district and year.
SELECT district, substr(date_of_transfer, 1, 4) AS year, count(*) AS n_sales,
       count(*) FILTER (WHERE ppd_category_type = 'B') AS n_category_b,
       count(*) FILTER (WHERE ppd_category_type = 'B') / count(*) AS share_b
FROM (SELECT DISTINCT * FROM price_paid) GROUP BY ALL
