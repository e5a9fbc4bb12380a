-- Staged rows loaded as one batch: clean five-part keys only, short outward codes dropped.
WITH parsed AS (
  SELECT string_split(key, ',') AS parts, value FROM staged_sales
  WHERE value IS NOT NULL AND len(string_split(key, ',')) = 5
), kept AS (
  SELECT parts[1] AS paon, parts[2] AS saon, parts[3] AS street, parts[4] AS locality, parts[5] AS outcode,
         value.Tran_uid AS Tran_uid, value.Price AS Price, coalesce(value.Date_tran, '') AS Date_Tran,
         coalesce(value.PType, '') AS PType, coalesce(value.Old_New, '') AS Old_New,
         coalesce(value.Duration, '') AS Duration, coalesce(value.PPD_cat, '') AS PPD_cat,
         coalesce(value.Record_stat, '') AS Record_stat
  FROM parsed WHERE length(parts[5]) >= 2
), stored AS (
  SELECT coalesce(PAON, '') AS paon, coalesce(SAON, '') AS saon, coalesce(Street, '') AS street,
         coalesce(Locality, '') AS locality, split_part(coalesce(Postcode, ''), ' ', 1) AS outcode,
         PropertyID, TRY_CAST(split_part(PropertyID, '-', -1) AS BIGINT) AS num
  FROM property_store
), best AS (
  SELECT paon, saon, street, locality, outcode, arg_max(PropertyID, (num, PropertyID)) AS stored_id
  FROM stored GROUP BY ALL
), fresh AS (
  SELECT paon, saon, street, locality, outcode, min(Date_Tran) AS first_date
  FROM kept ANTI JOIN best USING (paon, saon, street, locality, outcode) GROUP BY ALL
), numbered AS (
  SELECT f.*, coalesce(c.last_seq, 0) + row_number() OVER (
           PARTITION BY f.outcode ORDER BY first_date, paon, saon, street, locality) AS n
  FROM fresh f LEFT JOIN id_counters c ON c.outcode = f.outcode
), ids AS (
  SELECT paon, saon, street, locality, outcode, stored_id AS PropertyID FROM best
  UNION ALL
  SELECT paon, saon, street, locality, outcode, outcode || '-' || CASE WHEN n < 10000 THEN lpad(CAST(n AS VARCHAR), 4, '0') ELSE CAST(n AS VARCHAR) END FROM numbered
)
SELECT CAST(NULL AS VARCHAR) AS batch_month, i.PropertyID, k.Tran_uid, k.Price, k.Date_Tran, k.PType,
       k.Old_New, k.Duration, k.PPD_cat, k.Record_stat
FROM kept k JOIN ids i USING (paon, saon, street, locality, outcode)
