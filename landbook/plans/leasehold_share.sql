-- Share of leasehold sales per district, year and property type.
SELECT district, substr(date_of_transfer, 1, 4) AS year, property_type, count(*) AS n_sales,
       count(*) FILTER (WHERE duration = 'L') AS n_leasehold,
       count(*) FILTER (WHERE duration = 'L') / count(*) AS share
FROM (SELECT DISTINCT * FROM price_paid) GROUP BY ALL
