-- Sessions of added sales per street: a gap of more than 14 days starts a new one.
WITH s AS (
  SELECT replace(coalesce(street, ''), ',', '') AS street, split_part(coalesce(postcode, ''), ' ', 1) AS outcode,
         CAST(substr(date_of_transfer, 1, 10) AS DATE) AS d, transaction_id
  FROM (SELECT * EXCLUDE (received_at), min(received_at) AS received_at FROM pp_monthly GROUP BY ALL) WHERE record_status = 'A' AND NOT (CAST(substr(date_of_transfer, 1, 10) AS DATE) < CAST(batch_month || '-01' AS DATE) - INTERVAL 62 DAY)
), o AS (
  SELECT *, CASE WHEN lag(d) OVER w IS NULL OR date_diff('day', lag(d) OVER w, d) > 14 THEN 1 ELSE 0 END AS st
  FROM s WHERE street <> '' WINDOW w AS (PARTITION BY street, outcode ORDER BY d, transaction_id)
), g AS (
  SELECT *, sum(st) OVER (PARTITION BY street, outcode ORDER BY d, transaction_id) AS sess FROM o
)
SELECT street, outcode, strftime(min(d), '%Y-%m-%d') AS session_start, strftime(max(d), '%Y-%m-%d') AS session_end,
       count(*) AS n_sales
FROM g GROUP BY street, outcode, sess
