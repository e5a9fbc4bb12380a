-- Stored keys held by several IDs and the ID a load uses.
WITH s AS (SELECT DISTINCT coalesce(PAON, '') AS paon, coalesce(SAON, '') AS saon, coalesce(Street, '') AS street,
         coalesce(Locality, '') AS locality, split_part(coalesce(Postcode, ''), ' ', 1) AS outcode, PropertyID, TRY_CAST(split_part(PropertyID, '-', -1) AS BIGINT) AS num FROM property_store)
SELECT paon, saon, street, locality, outcode, count(*) AS n_ids, list(PropertyID ORDER BY num, PropertyID) AS ids,
       arg_max(PropertyID, (num, PropertyID)) AS chosen_id
FROM s GROUP BY paon, saon, street, locality, outcode HAVING count(*) >= 2
