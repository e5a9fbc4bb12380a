-- Highest property number per outward code after a full load of district KESTRELFORD.
WITH sales AS (
  SELECT replace(coalesce(paon, ''), ',', '') AS paon,
         replace(coalesce(saon, ''), ',', '') AS saon,
         replace(coalesce(street, ''), ',', '') AS street,
         replace(coalesce(locality, ''), ',', '') AS locality,
         split_part(coalesce(postcode, ''), ' ', 1) AS outcode
  FROM price_paid WHERE district = 'KESTRELFORD'
)
SELECT outcode, count(*) AS last_seq
FROM (SELECT DISTINCT paon, saon, street, locality, outcode FROM sales WHERE length(outcode) >= 2)
GROUP BY outcode
