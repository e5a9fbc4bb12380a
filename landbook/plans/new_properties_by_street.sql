-- Streets whose added monthly sales include keys the store lacks.
WITH m AS (SELECT * FROM (SELECT replace(coalesce(paon, ''), ',', '') AS paon,
         replace(coalesce(saon, ''), ',', '') AS saon,
         replace(coalesce(street, ''), ',', '') AS street,
         replace(coalesce(locality, ''), ',', '') AS locality,
         split_part(coalesce(postcode, ''), ' ', 1) AS outcode, * EXCLUDE (paon, saon, street, locality) FROM pp_monthly
   WHERE district = 'KESTRELFORD') WHERE record_status = 'A' AND length(outcode) >= 2),
s AS (SELECT DISTINCT coalesce(PAON, '') AS paon, coalesce(SAON, '') AS saon, coalesce(Street, '') AS street,
         coalesce(Locality, '') AS locality, split_part(coalesce(Postcode, ''), ' ', 1) AS outcode FROM property_store),
n AS (SELECT * FROM m ANTI JOIN s USING (paon, saon, street, locality, outcode))
SELECT street, outcode, count(DISTINCT (paon, saon, street, locality, outcode)) AS n_new_properties,
       count(*) AS n_sales
FROM n GROUP BY street, outcode
