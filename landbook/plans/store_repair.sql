-- One row for each stored address with its repaired ID, merged IDs and sales.
WITH p AS (
  SELECT DISTINCT PropertyID, coalesce(PAON, '') AS paon, coalesce(SAON, '') AS saon, coalesce(Street, '') AS street,
         coalesce(Locality, '') AS locality, split_part(coalesce(Postcode, ''), ' ', 1) AS outcode,
         Postcode, TownCity, District, County, coalesce(TRY_CAST(split_part(PropertyID, '-', -1) AS BIGINT), -1) AS num
  FROM property_store
), own AS (
  SELECT *, PropertyID NOT IN (SELECT PropertyID FROM (SELECT DISTINCT PropertyID, paon, saon, street, locality, outcode FROM p)
                               GROUP BY PropertyID HAVING count(*) > 1) AS own FROM p
), k AS (
  SELECT paon, saon, street, locality, outcode, count(DISTINCT PropertyID) FILTER (own) AS n_own,
         arg_max((PropertyID, Postcode, TownCity, District, County), (own, num, PropertyID, Postcode, TownCity, District, County)) AS b
  FROM own GROUP BY ALL
), high AS (
  SELECT outcode, max(n) AS n FROM (
    SELECT left(PropertyID, length(PropertyID) - length(split_part(PropertyID, '-', -1)) - 1) AS outcode, num AS n FROM p
    UNION ALL SELECT outcode, last_seq FROM id_counters) GROUP BY outcode
), ids AS (
  SELECT k.* EXCLUDE (b), b[2] AS Postcode, b[3] AS TownCity, b[4] AS District, b[5] AS County,
         CASE WHEN n_own > 0 THEN b[1] ELSE outcode || '-' || format('{:04d}', coalesce(high.n, 0) + row_number() OVER (
           PARTITION BY outcode, n_own > 0 ORDER BY paon, saon, street, locality)) END AS PropertyID
  FROM k LEFT JOIN high USING (outcode)
), s AS (
  SELECT ids.PropertyID, count(DISTINCT t.Tran_uid) AS n_sales
  FROM transaction_store t JOIN (SELECT DISTINCT PropertyID, paon, saon, street, locality, outcode FROM own WHERE own) o USING (PropertyID)
  JOIN ids USING (paon, saon, street, locality, outcode) GROUP BY ALL
)
SELECT PropertyID, Postcode, paon AS PAON, saon AS SAON, street AS Street, locality AS Locality, TownCity, District, County,
       greatest(n_own - 1, 0) AS n_merged, coalesce(n_sales, 0) AS n_sales
FROM ids LEFT JOIN s USING (PropertyID)
