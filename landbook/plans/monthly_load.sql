-- Monthly batches of district KESTRELFORD in order: stored keys keep their highest ID, new keys are numbered from the counters.
WITH m AS (
  SELECT replace(coalesce(paon, ''), ',', '') AS paon,
         replace(coalesce(saon, ''), ',', '') AS saon,
         replace(coalesce(street, ''), ',', '') AS street,
         replace(coalesce(locality, ''), ',', '') AS locality,
         split_part(coalesce(postcode, ''), ' ', 1) AS outcode, *
  FROM pp_monthly WHERE district = 'KESTRELFORD'
), kept AS (SELECT * FROM m WHERE true AND length(outcode) >= 2),
stored AS (
  SELECT coalesce(PAON, '') AS paon, coalesce(SAON, '') AS saon, coalesce(Street, '') AS street,
         coalesce(Locality, '') AS locality, split_part(coalesce(Postcode, ''), ' ', 1) AS outcode,
         PropertyID, TRY_CAST(split_part(PropertyID, '-', -1) AS BIGINT) AS num
  FROM property_store
), best AS (
  SELECT paon, saon, street, locality, outcode, arg_max(PropertyID, (num, PropertyID)) AS stored_id
  FROM stored GROUP BY ALL
), kb AS (
  SELECT paon, saon, street, locality, outcode, batch_month, min(date_of_transfer) AS first_date
  FROM kept GROUP BY ALL
), fresh AS (
  SELECT * FROM (
    SELECT kb.*, row_number() OVER (PARTITION BY paon, saon, street, locality, outcode
                                    ORDER BY batch_month) AS r
    FROM kb ANTI JOIN best USING (paon, saon, street, locality, outcode)) WHERE r = 1
), numbered AS (
  SELECT f.*, coalesce(c.last_seq, 0) + row_number() OVER (
           PARTITION BY f.outcode ORDER BY batch_month, first_date, paon, saon, street, locality) AS n
  FROM fresh f LEFT JOIN id_counters c ON c.outcode = f.outcode
), ids AS (
  SELECT paon, saon, street, locality, outcode, stored_id AS PropertyID FROM best
  UNION ALL
  SELECT paon, saon, street, locality, outcode, outcode || '-' || CASE WHEN n < 10000 THEN lpad(CAST(n AS VARCHAR), 4, '0') ELSE CAST(n AS VARCHAR) END FROM numbered
)
SELECT k.batch_month, i.PropertyID, k.transaction_id AS Tran_uid, k.price AS Price,
       k.date_of_transfer AS Date_Tran, k.property_type AS PType, k.old_new AS Old_New,
       k.duration AS Duration, k.ppd_category_type AS PPD_cat, k.record_status AS Record_stat
FROM kept k JOIN ids i USING (paon, saon, street, locality, outcode)
