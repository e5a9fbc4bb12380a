-- Counts and medians of every release, computed from all its transactions, where they differ from the release before.
WITH r AS (
  SELECT *, '' AS batch_month, CAST(NULL AS TIMESTAMP) AS received_at FROM price_paid
  UNION ALL BY NAME SELECT * FROM pp_monthly
), d AS (SELECT * EXCLUDE (received_at), min(received_at) AS received_at FROM r GROUP BY ALL),
releases AS (SELECT DISTINCT batch_month AS release FROM r),
o AS (
  SELECT release, d.*, row_number() OVER (PARTITION BY release, transaction_id ORDER BY batch_month DESC, received_at DESC NULLS LAST,
           CASE record_status WHEN 'A' THEN 0 WHEN 'C' THEN 1 WHEN 'D' THEN 2 ELSE 3 END DESC,
           price DESC NULLS LAST, date_of_transfer DESC NULLS LAST, postcode DESC NULLS LAST, property_type DESC NULLS LAST, old_new DESC NULLS LAST, duration DESC NULLS LAST, paon DESC NULLS LAST, saon DESC NULLS LAST, street DESC NULLS LAST, locality DESC NULLS LAST, town_city DESC NULLS LAST, district DESC NULLS LAST, county DESC NULLS LAST, ppd_category_type DESC NULLS LAST) AS k
  FROM releases JOIN d ON batch_month <= release
), s AS (
  SELECT release, district, left(date_of_transfer, 7) AS sale_month, count(*) AS n, median(price) AS m
  FROM o WHERE k = 1 AND record_status <> 'D' AND ppd_category_type = 'A' GROUP BY ALL
), grid AS (
  SELECT release, lag(release) OVER (PARTITION BY district, sale_month ORDER BY release) AS prior, district, sale_month
  FROM releases, (SELECT DISTINCT district, sale_month FROM s)
)
SELECT g.release, district, sale_month, coalesce(b.n, 0) AS n_before, coalesce(a.n, 0) AS n_after,
       b.m AS median_before, a.m AS median_after
FROM grid g LEFT JOIN s a USING (release, district, sale_month)
LEFT JOIN (SELECT release AS prior, * EXCLUDE (release) FROM s) b USING (prior, district, sale_month)
WHERE g.prior IS NOT NULL AND (coalesce(a.n, 0), a.m) IS DISTINCT FROM (coalesce(b.n, 0), b.m)
