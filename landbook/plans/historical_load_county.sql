-- Property table of a full load of county NORTH KESTRELSHIRE, sales without a postcode kept.
WITH sales AS (
  SELECT replace(coalesce(paon, ''), ',', '') AS paon,
         replace(coalesce(saon, ''), ',', '') AS saon,
         replace(coalesce(street, ''), ',', '') AS street,
         replace(coalesce(locality, ''), ',', '') AS locality,
         split_part(coalesce(postcode, ''), ' ', 1) AS outcode,
         coalesce(postcode, '') AS postcode, replace(town_city, ',', '') AS town_city,
         district, county, date_of_transfer, transaction_id
  FROM price_paid WHERE county = 'NORTH KESTRELSHIRE'
), props AS (
  SELECT paon, saon, street, locality, outcode,
         min(date_of_transfer) AS first_date,
         arg_max(postcode, date_of_transfer || transaction_id) AS postcode,
         arg_max(town_city, date_of_transfer || transaction_id) AS town_city,
         arg_max(district, date_of_transfer || transaction_id) AS district,
         arg_max(county, date_of_transfer || transaction_id) AS county
  FROM sales 
  GROUP BY paon, saon, street, locality, outcode
), numbered AS (
  SELECT *, row_number() OVER (
           PARTITION BY outcode ORDER BY first_date, paon, saon, street, locality) AS n
  FROM props
)
SELECT outcode || '-' || CASE WHEN n < 10000 THEN lpad(CAST(n AS VARCHAR), 4, '0') ELSE CAST(n AS VARCHAR) END AS PropertyID, postcode AS Postcode, paon AS PAON, saon AS SAON, street AS Street,
       locality AS Locality, town_city AS TownCity, district AS District, county AS County
FROM numbered
