-- Stored properties whose address agrees, but for case and punctuation, with an unmatched monthly sale.
WITH m AS (SELECT transaction_id, replace(coalesce(paon, ''), ',', '') AS k1, replace(coalesce(saon, ''), ',', '') AS k2,
         replace(coalesce(street, ''), ',', '') AS k3, replace(coalesce(locality, ''), ',', '') AS k4,
         split_part(coalesce(postcode, ''), ' ', 1) AS k5,
         [lower(regexp_replace(coalesce(x, ''), '[^\p{L}\p{Nd}]', '', 'g'))
          FOR x IN [paon, saon, street, locality, town_city, district]] AS place
  FROM pp_monthly WHERE record_status = 'A'),
s AS (SELECT PropertyID, coalesce(PAON, '') AS k1, coalesce(SAON, '') AS k2, coalesce(Street, '') AS k3,
         coalesce(Locality, '') AS k4, split_part(coalesce(Postcode, ''), ' ', 1) AS k5,
         [lower(regexp_replace(coalesce(x, ''), '[^\p{L}\p{Nd}]', '', 'g'))
          FOR x IN [PAON, SAON, Street, Locality, TownCity, District]] AS place
  FROM property_store),
unmatched AS (SELECT * FROM m WHERE length(k5) < 2 OR (k1, k2, k3, k4, k5) NOT IN (SELECT (k1, k2, k3, k4, k5) FROM s)),
pairs AS (SELECT DISTINCT transaction_id, PropertyID FROM unmatched JOIN s USING (place))
SELECT transaction_id, PropertyID, count(*) OVER (PARTITION BY transaction_id) AS n_candidates FROM pairs
