-- Monthly sales of stored keys under a different non-empty postcode.
WITH m AS (SELECT * FROM (SELECT replace(coalesce(paon, ''), ',', '') AS paon,
         replace(coalesce(saon, ''), ',', '') AS saon,
         replace(coalesce(street, ''), ',', '') AS street,
         replace(coalesce(locality, ''), ',', '') AS locality,
         split_part(coalesce(postcode, ''), ' ', 1) AS outcode, * EXCLUDE (paon, saon, street, locality) FROM pp_monthly
   WHERE district = 'KESTRELFORD')),
s AS (SELECT coalesce(PAON, '') AS paon, coalesce(SAON, '') AS saon, coalesce(Street, '') AS street,
         coalesce(Locality, '') AS locality, split_part(coalesce(Postcode, ''), ' ', 1) AS outcode, PropertyID, Postcode FROM property_store)
SELECT DISTINCT m.transaction_id, s.PropertyID, s.Postcode AS stored_postcode, m.postcode AS sale_postcode,
       m.date_of_transfer
FROM m JOIN s USING (paon, saon, street, locality, outcode)
WHERE m.postcode <> '' AND m.postcode IS DISTINCT FROM s.Postcode
