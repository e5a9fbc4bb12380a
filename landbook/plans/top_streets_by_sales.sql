-- Ten streets with most distinct sales per district.
WITH s AS (
  SELECT district, replace(coalesce(street, ''), ',', '') AS street,
         split_part(coalesce(postcode, ''), ' ', 1) AS outcode
  FROM (SELECT DISTINCT * FROM price_paid)
), c AS (SELECT district, street, outcode, count(*) AS n_sales FROM s WHERE street <> '' GROUP BY ALL),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY district ORDER BY n_sales DESC, street, outcode) AS INTEGER) AS rank
  FROM c
)
SELECT district, rank, street, outcode, n_sales FROM r WHERE rank <= 10
