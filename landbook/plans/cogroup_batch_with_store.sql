-- Monthly sales count and stored IDs per address key, either side possibly empty.
WITH m AS (
  SELECT replace(coalesce(paon, ''), ',', '') AS paon,
         replace(coalesce(saon, ''), ',', '') AS saon,
         replace(coalesce(street, ''), ',', '') AS street,
         replace(coalesce(locality, ''), ',', '') AS locality,
         split_part(coalesce(postcode, ''), ' ', 1) AS outcode FROM pp_monthly WHERE district = 'KESTRELFORD'
), s AS (
  SELECT coalesce(PAON, '') AS paon, coalesce(SAON, '') AS saon, coalesce(Street, '') AS street,
         coalesce(Locality, '') AS locality, split_part(coalesce(Postcode, ''), ' ', 1) AS outcode,
         PropertyID FROM property_store
), mc AS (SELECT paon, saon, street, locality, outcode, count(*) AS n FROM m GROUP BY ALL),
sc AS (SELECT paon, saon, street, locality, outcode, list_sort(list(DISTINCT PropertyID)) AS ids FROM s GROUP BY ALL)
SELECT paon, saon, street, locality, outcode, coalesce(n, 0) AS n_sales,
       coalesce(ids, CAST([] AS VARCHAR[])) AS stored_ids
FROM mc FULL OUTER JOIN sc USING (paon, saon, street, locality, outcode)
