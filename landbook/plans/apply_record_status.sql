-- Current transactions after add, change and delete records in order.
WITH r AS (SELECT * FROM (SELECT * EXCLUDE (received_at), min(received_at) AS received_at FROM pp_monthly GROUP BY ALL)),
o AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY batch_month DESC, received_at DESC,
           CASE record_status WHEN 'A' THEN 0 WHEN 'C' THEN 1 WHEN 'D' THEN 2 ELSE 3 END DESC,
           transaction_id DESC NULLS LAST, price DESC NULLS LAST, date_of_transfer DESC NULLS LAST, postcode DESC NULLS LAST, property_type DESC NULLS LAST, old_new DESC NULLS LAST, duration DESC NULLS LAST, paon DESC NULLS LAST, saon DESC NULLS LAST, street DESC NULLS LAST, locality DESC NULLS LAST, town_city DESC NULLS LAST, district DESC NULLS LAST, county DESC NULLS LAST, ppd_category_type DESC NULLS LAST, record_status DESC NULLS LAST, batch_month DESC NULLS LAST) AS k
  FROM r
)
SELECT * EXCLUDE (received_at, k) FROM o WHERE k = 1 AND record_status <> 'D'
