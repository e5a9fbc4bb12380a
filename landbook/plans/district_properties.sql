-- Properties of district KESTRELFORD from a full load: address key, number
-- within the outward code by first sale then address, latest postcode.
WITH sales AS (
  SELECT replace(coalesce(paon, ''), ',', '') AS paon,
         replace(coalesce(saon, ''), ',', '') AS saon,
         replace(coalesce(street, ''), ',', '') AS street,
         replace(coalesce(locality, ''), ',', '') AS locality,
         split_part(coalesce(postcode, ''), ' ', 1) AS outcode,
         coalesce(postcode, '') AS postcode,
         date_of_transfer, transaction_id
  FROM price_paid
  WHERE district = 'KESTRELFORD'
), props AS (
  SELECT paon, saon, street, locality, outcode,
         min(date_of_transfer) AS first_date,
         arg_max(postcode, date_of_transfer || transaction_id) AS postcode
  FROM sales
  WHERE length(outcode) >= 2
  GROUP BY paon, saon, street, locality, outcode
), numbered AS (
  SELECT *, row_number() OVER (
           PARTITION BY outcode ORDER BY first_date, paon, saon, street, locality) AS n
  FROM props
)
SELECT outcode || '-' || CASE WHEN n < 10000 THEN lpad(CAST(n AS VARCHAR), 4, '0')
                              ELSE CAST(n AS VARCHAR) END AS PropertyID,
       postcode AS Postcode, paon AS PAON, saon AS SAON, street AS Street, locality AS Locality
FROM numbered
