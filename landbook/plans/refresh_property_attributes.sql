-- Distinct stored properties refreshed from their latest added or changed monthly sale.
WITH p AS (SELECT DISTINCT * FROM property_store),
m AS (
  SELECT replace(coalesce(paon, ''), ',', '') AS paon,
         replace(coalesce(saon, ''), ',', '') AS saon,
         replace(coalesce(street, ''), ',', '') AS street,
         replace(coalesce(locality, ''), ',', '') AS locality,
         split_part(coalesce(postcode, ''), ' ', 1) AS outcode, coalesce(postcode, '') AS pc, replace(town_city, ',', '') AS tc, district, county,
         date_of_transfer || transaction_id AS o
  FROM pp_monthly WHERE record_status IN ('A', 'C')
), l AS (
  SELECT paon, saon, street, locality, outcode, arg_max(pc, o) AS pc, arg_max(tc, o) AS tc,
         arg_max(district, o) AS d, arg_max(county, o) AS c
  FROM m WHERE length(outcode) >= 2 GROUP BY ALL
)
SELECT p.PropertyID, coalesce(l.pc, p.Postcode) AS Postcode, p.PAON, p.SAON, p.Street, p.Locality,
       CASE WHEN l.pc IS NULL THEN p.TownCity ELSE l.tc END AS TownCity,
       CASE WHEN l.pc IS NULL THEN p.District ELSE l.d END AS District,
       CASE WHEN l.pc IS NULL THEN p.County ELSE l.c END AS County, l.pc IS NOT NULL AS updated
FROM p LEFT JOIN l ON l.paon = coalesce(p.PAON, '') AND l.saon = coalesce(p.SAON, '')
  AND l.street = coalesce(p.Street, '') AND l.locality = coalesce(p.Locality, '')
  AND l.outcode = split_part(coalesce(p.Postcode, ''), ' ', 1)
