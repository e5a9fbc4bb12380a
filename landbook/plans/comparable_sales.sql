-- The five most recent comparable sales of every sale whose last record came with a monthly file.
WITH r AS (
  SELECT *, '' AS batch_month, CAST(NULL AS TIMESTAMP) AS received_at FROM price_paid
  UNION ALL BY NAME SELECT * FROM pp_monthly
), d AS (SELECT * EXCLUDE (received_at), min(received_at) AS received_at FROM r GROUP BY ALL),
o AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY batch_month DESC, received_at DESC NULLS LAST,
           CASE record_status WHEN 'A' THEN 0 WHEN 'C' THEN 1 WHEN 'D' THEN 2 ELSE 3 END DESC,
           price DESC NULLS LAST, date_of_transfer DESC NULLS LAST, postcode DESC NULLS LAST, property_type DESC NULLS LAST, old_new DESC NULLS LAST, duration DESC NULLS LAST, paon DESC NULLS LAST, saon DESC NULLS LAST, street DESC NULLS LAST, locality DESC NULLS LAST, town_city DESC NULLS LAST, district DESC NULLS LAST, county DESC NULLS LAST, ppd_category_type DESC NULLS LAST) AS k
  FROM d
), s AS (
  SELECT transaction_id, price, date_of_transfer, batch_month, property_type, duration, ppd_category_type,
         split_part(coalesce(postcode, ''), ' ', 1) AS outcode,
         (replace(coalesce(paon, ''), ',', ''), replace(coalesce(saon, ''), ',', ''),
          replace(coalesce(street, ''), ',', ''), replace(coalesce(locality, ''), ',', '')) AS address
  FROM o WHERE k = 1 AND record_status <> 'D'
), c AS (
  SELECT a.transaction_id, b.transaction_id AS comparable_id, b.price AS comparable_price, b.date_of_transfer AS comparable_date,
         row_number() OVER (PARTITION BY a.transaction_id ORDER BY b.date_of_transfer DESC, b.transaction_id DESC) AS rank
  FROM s a JOIN s b USING (outcode, property_type, duration)
  WHERE a.batch_month <> '' AND length(outcode) >= 2 AND b.ppd_category_type = 'A'
    AND b.date_of_transfer < a.date_of_transfer AND b.address <> a.address
)
SELECT transaction_id, CAST(rank AS INTEGER) AS rank, comparable_id, comparable_price, comparable_date FROM c WHERE rank <= 5
