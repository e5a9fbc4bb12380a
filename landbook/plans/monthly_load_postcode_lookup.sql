-- Monthly load of district KESTRELFORD where a stored property can match only when its
-- full postcode occurs among its batch's kept rows; created properties match on key alone.
WITH m AS (
  SELECT replace(coalesce(paon, ''), ',', '') AS paon,
         replace(coalesce(saon, ''), ',', '') AS saon,
         replace(coalesce(street, ''), ',', '') AS street,
         replace(coalesce(locality, ''), ',', '') AS locality,
         split_part(coalesce(postcode, ''), ' ', 1) AS outcode,
         coalesce(postcode, '') AS pc, * EXCLUDE (paon, saon, street, locality)
  FROM pp_monthly WHERE district = 'KESTRELFORD'
), kept AS (SELECT * FROM m WHERE length(outcode) >= 2),
stored AS (
  SELECT coalesce(PAON, '') AS paon, coalesce(SAON, '') AS saon, coalesce(Street, '') AS street,
         coalesce(Locality, '') AS locality, split_part(coalesce(Postcode, ''), ' ', 1) AS outcode,
         Postcode, PropertyID, TRY_CAST(split_part(PropertyID, '-', -1) AS BIGINT) AS num
  FROM property_store
), batch_pcs AS (SELECT DISTINCT batch_month, pc FROM kept WHERE pc <> ''),
best AS (
  SELECT s.paon, s.saon, s.street, s.locality, s.outcode, b.batch_month,
         arg_max(s.PropertyID, (s.num, s.PropertyID)) AS stored_id,
         max((s.num, s.PropertyID)) AS stored_rank
  FROM stored s JOIN batch_pcs b ON b.pc = s.Postcode
  GROUP BY s.paon, s.saon, s.street, s.locality, s.outcode, b.batch_month
), kb AS (
  SELECT paon, saon, street, locality, outcode, batch_month, min(date_of_transfer) AS first_date FROM kept GROUP BY ALL
), kb2 AS (
  SELECT kb.*, best.stored_id, best.stored_rank FROM kb LEFT JOIN best USING (paon, saon, street, locality, outcode, batch_month)
), b0 AS (
  SELECT paon, saon, street, locality, outcode, min(batch_month) AS b0 FROM kb2 WHERE stored_id IS NULL GROUP BY ALL
), fresh AS (
  SELECT kb2.paon, kb2.saon, kb2.street, kb2.locality, kb2.outcode, kb2.batch_month, kb2.first_date
  FROM kb2 JOIN b0 USING (paon, saon, street, locality, outcode) WHERE kb2.batch_month = b0.b0
), numbered AS (
  SELECT f.*, coalesce(c.last_seq, 0) + row_number() OVER (
           PARTITION BY f.outcode ORDER BY batch_month, first_date, paon, saon, street, locality) AS n
  FROM fresh f LEFT JOIN id_counters c ON c.outcode = f.outcode
), created AS (
  SELECT paon, saon, street, locality, outcode, batch_month AS b0, n,
         outcode || '-' || CASE WHEN n < 10000 THEN lpad(CAST(n AS VARCHAR), 4, '0') ELSE CAST(n AS VARCHAR) END AS created_id
  FROM numbered
), ids AS (
  SELECT kb2.paon, kb2.saon, kb2.street, kb2.locality, kb2.outcode, kb2.batch_month,
         CASE WHEN c.created_id IS NULL OR kb2.batch_month < c.b0 THEN kb2.stored_id
              WHEN kb2.batch_month = c.b0 THEN c.created_id
              WHEN kb2.stored_id IS NULL THEN c.created_id
              WHEN kb2.stored_rank > (c.n, c.created_id) THEN kb2.stored_id
              ELSE c.created_id END AS PropertyID
  FROM kb2 LEFT JOIN created c USING (paon, saon, street, locality, outcode)
)
SELECT k.batch_month, i.PropertyID, k.transaction_id AS Tran_uid, k.price AS Price,
       k.date_of_transfer AS Date_Tran, k.property_type AS PType, k.old_new AS Old_New,
       k.duration AS Duration, k.ppd_category_type AS PPD_cat, k.record_status AS Record_stat
FROM kept k JOIN ids i USING (paon, saon, street, locality, outcode, batch_month)
