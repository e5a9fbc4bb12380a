-- Kept monthly sales of district KESTRELFORD with the highest stored ID of their address key.
WITH m AS (
  SELECT batch_month, transaction_id, replace(coalesce(paon, ''), ',', '') AS paon,
         replace(coalesce(saon, ''), ',', '') AS saon,
         replace(coalesce(street, ''), ',', '') AS street,
         replace(coalesce(locality, ''), ',', '') AS locality,
         split_part(coalesce(postcode, ''), ' ', 1) AS outcode
  FROM pp_monthly WHERE district = 'KESTRELFORD'
), k AS (SELECT * FROM m WHERE length(outcode) >= 2),
s AS (
  SELECT coalesce(PAON, '') AS paon, coalesce(SAON, '') AS saon, coalesce(Street, '') AS street,
         coalesce(Locality, '') AS locality, split_part(coalesce(Postcode, ''), ' ', 1) AS outcode,
         arg_max(PropertyID, (TRY_CAST(split_part(PropertyID, '-', -1) AS BIGINT), PropertyID)) AS PropertyID
  FROM property_store GROUP BY ALL
)
SELECT k.batch_month, k.transaction_id, k.paon, k.saon, k.street, k.locality, k.outcode, s.PropertyID
FROM k LEFT JOIN s USING (paon, saon, street, locality, outcode)
