-- Stored properties breaking a store rule, one row per ID and issue, with the ID's row count.
WITH grouped AS (
  SELECT PropertyID, Postcode, PAON, SAON, Street, Locality, TownCity, District, County, count(*) AS copies
  FROM property_store GROUP BY ALL
), per_id AS (
  SELECT PropertyID, sum(copies) AS n_rows, max(copies) AS max_copies FROM grouped GROUP BY PropertyID
), keys AS (
  SELECT DISTINCT PropertyID, coalesce(PAON, '') AS paon, coalesce(SAON, '') AS saon,
         coalesce(Street, '') AS street, coalesce(Locality, '') AS locality,
         split_part(coalesce(Postcode, ''), ' ', 1) AS outcode
  FROM property_store
), keys_per_id AS (
  SELECT PropertyID, count(*) AS n_keys FROM keys GROUP BY PropertyID
), ids_per_key AS (
  SELECT paon, saon, street, locality, outcode, count(DISTINCT PropertyID) AS n_ids FROM keys GROUP BY ALL
), shared AS (
  SELECT DISTINCT k.PropertyID FROM keys k JOIN ids_per_key i USING (paon, saon, street, locality, outcode)
  WHERE i.n_ids > 1
), mismatch AS (
  SELECT DISTINCT PropertyID FROM property_store
  WHERE (CASE WHEN PropertyID LIKE '%-%' THEN regexp_extract(PropertyID, '^(.*)-[^-]*$', 1) END)
        IS DISTINCT FROM split_part(coalesce(Postcode, ''), ' ', 1)
)
SELECT PropertyID, 'repeated_row' AS issue, n_rows FROM per_id WHERE max_copies > 1
UNION ALL
SELECT PropertyID, 'id_on_several_keys', n_rows FROM per_id JOIN keys_per_id USING (PropertyID) WHERE n_keys > 1
UNION ALL
SELECT PropertyID, 'key_with_several_ids', n_rows FROM per_id JOIN shared USING (PropertyID)
UNION ALL
SELECT PropertyID, 'id_outcode_mismatch', n_rows FROM per_id JOIN mismatch USING (PropertyID)
UNION ALL
SELECT PropertyID, 'malformed_id', n_rows FROM per_id WHERE NOT regexp_full_match(PropertyID, '.*-[0-9]{4,}')
