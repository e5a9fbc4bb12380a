-- Counters after each monthly batch of district KESTRELFORD: saved counters plus new properties so far.
WITH kept AS (
  SELECT replace(coalesce(paon, ''), ',', '') AS paon,
         replace(coalesce(saon, ''), ',', '') AS saon,
         replace(coalesce(street, ''), ',', '') AS street,
         replace(coalesce(locality, ''), ',', '') AS locality,
         split_part(coalesce(postcode, ''), ' ', 1) AS outcode, batch_month
  FROM pp_monthly WHERE district = 'KESTRELFORD'
), k AS (SELECT * FROM kept WHERE length(outcode) >= 2),
stored AS (
  SELECT DISTINCT coalesce(PAON, '') AS paon, coalesce(SAON, '') AS saon, coalesce(Street, '') AS street,
         coalesce(Locality, '') AS locality, split_part(coalesce(Postcode, ''), ' ', 1) AS outcode
  FROM property_store
), fresh AS (
  SELECT paon, saon, street, locality, outcode, min(batch_month) AS b0
  FROM k ANTI JOIN stored USING (paon, saon, street, locality, outcode) GROUP BY ALL
), months AS (SELECT DISTINCT batch_month FROM k),
codes AS (
  SELECT outcode, last_seq AS base, '' AS since FROM id_counters
  UNION ALL
  SELECT DISTINCT outcode, 0, b0 FROM fresh WHERE outcode NOT IN (SELECT outcode FROM id_counters)
)
SELECT m.batch_month, c.outcode,
       c.base + (SELECT count(*) FROM fresh f WHERE f.outcode = c.outcode AND f.b0 <= m.batch_month) AS last_seq
FROM months m JOIN codes c ON c.since <= m.batch_month
