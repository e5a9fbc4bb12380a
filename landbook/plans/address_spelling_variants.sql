-- Address keys written in more than one raw spelling.
WITH s AS (
  SELECT replace(coalesce(paon, ''), ',', '') AS paon,
         replace(coalesce(saon, ''), ',', '') AS saon,
         replace(coalesce(street, ''), ',', '') AS street,
         replace(coalesce(locality, ''), ',', '') AS locality,
         split_part(coalesce(postcode, ''), ' ', 1) AS outcode, transaction_id,
         concat_ws('|', coalesce(paon, ''), coalesce(saon, ''), coalesce(street, ''), coalesce(locality, '')) AS variant
  FROM price_paid
)
SELECT paon, saon, street, locality, outcode, count(DISTINCT variant) AS n_variants,
       list_sort(list(DISTINCT variant)) AS variants, count(DISTINCT transaction_id) AS n_sales
FROM s GROUP BY paon, saon, street, locality, outcode HAVING count(DISTINCT variant) >= 2
