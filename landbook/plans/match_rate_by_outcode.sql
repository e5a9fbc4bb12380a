-- Share of added monthly sales per batch and code that match a stored key.
WITH m AS (SELECT * FROM (SELECT replace(coalesce(paon, ''), ',', '') AS paon,
         replace(coalesce(saon, ''), ',', '') AS saon,
         replace(coalesce(street, ''), ',', '') AS street,
         replace(coalesce(locality, ''), ',', '') AS locality,
         split_part(coalesce(postcode, ''), ' ', 1) AS outcode, * EXCLUDE (paon, saon, street, locality) FROM pp_monthly
   WHERE district = 'KESTRELFORD') WHERE record_status = 'A' AND length(outcode) >= 2),
s AS (SELECT DISTINCT coalesce(PAON, '') AS paon, coalesce(SAON, '') AS saon, coalesce(Street, '') AS street,
         coalesce(Locality, '') AS locality, split_part(coalesce(Postcode, ''), ' ', 1) AS outcode, true AS known FROM property_store)
SELECT batch_month, outcode, count(*) AS n_rows, count(known) AS n_matched, count(known) / count(*) AS match_rate
FROM m LEFT JOIN s USING (paon, saon, street, locality, outcode) GROUP BY ALL
