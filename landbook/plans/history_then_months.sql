-- Property table after a full load of district KESTRELFORD followed by every monthly batch in order.
WITH h AS (
  SELECT replace(coalesce(paon, ''), ',', '') AS paon,
         replace(coalesce(saon, ''), ',', '') AS saon,
         replace(coalesce(street, ''), ',', '') AS street,
         replace(coalesce(locality, ''), ',', '') AS locality,
         split_part(coalesce(postcode, ''), ' ', 1) AS outcode,
         coalesce(postcode, '') AS pc, replace(town_city, ',', '') AS tc, district, county,
         date_of_transfer, transaction_id FROM price_paid WHERE district = 'KESTRELFORD'
), hk AS (SELECT * FROM h WHERE length(outcode) >= 2),
hp AS (
  SELECT paon, saon, street, locality, outcode, min(date_of_transfer) AS first_date,
         arg_max(pc, date_of_transfer || transaction_id) AS pc, arg_max(tc, date_of_transfer || transaction_id) AS tc,
         arg_max(district, date_of_transfer || transaction_id) AS d, arg_max(county, date_of_transfer || transaction_id) AS c
  FROM hk GROUP BY paon, saon, street, locality, outcode
), hn AS (
  SELECT *, row_number() OVER (PARTITION BY outcode ORDER BY first_date, paon, saon, street, locality) AS n FROM hp
), hc AS (SELECT outcode, count(*) AS last_seq FROM hp GROUP BY outcode),
m AS (
  SELECT replace(coalesce(paon, ''), ',', '') AS paon,
         replace(coalesce(saon, ''), ',', '') AS saon,
         replace(coalesce(street, ''), ',', '') AS street,
         replace(coalesce(locality, ''), ',', '') AS locality,
         split_part(coalesce(postcode, ''), ' ', 1) AS outcode,
         coalesce(postcode, '') AS pc, replace(town_city, ',', '') AS tc, district, county,
         date_of_transfer, transaction_id, batch_month FROM pp_monthly WHERE district = 'KESTRELFORD'
), mk AS (SELECT * FROM m WHERE length(outcode) >= 2),
first_batch AS (
  SELECT paon, saon, street, locality, outcode, min(batch_month) AS b0
  FROM mk ANTI JOIN hp USING (paon, saon, street, locality, outcode) GROUP BY ALL
), fresh AS (
  SELECT mk.paon, mk.saon, mk.street, mk.locality, mk.outcode, f.b0, min(mk.date_of_transfer) AS first_date,
         arg_max(mk.pc, mk.date_of_transfer || mk.transaction_id) AS pc,
         arg_max(mk.tc, mk.date_of_transfer || mk.transaction_id) AS tc,
         arg_max(mk.district, mk.date_of_transfer || mk.transaction_id) AS d,
         arg_max(mk.county, mk.date_of_transfer || mk.transaction_id) AS c
  FROM mk JOIN first_batch f ON f.paon = mk.paon AND f.saon = mk.saon AND f.street = mk.street
    AND f.locality = mk.locality AND f.outcode = mk.outcode AND f.b0 = mk.batch_month
  GROUP BY mk.paon, mk.saon, mk.street, mk.locality, mk.outcode, f.b0
), fn AS (
  SELECT fresh.*, coalesce(hc.last_seq, 0) + row_number() OVER (
           PARTITION BY fresh.outcode ORDER BY b0, first_date, paon, saon, street, locality) AS n
  FROM fresh LEFT JOIN hc ON hc.outcode = fresh.outcode
)
SELECT outcode || '-' || CASE WHEN n < 10000 THEN lpad(CAST(n AS VARCHAR), 4, '0') ELSE CAST(n AS VARCHAR) END AS PropertyID, pc AS Postcode, paon AS PAON, saon AS SAON, street AS Street, locality AS Locality,
       tc AS TownCity, d AS District, c AS County FROM hn
UNION ALL
SELECT outcode || '-' || CASE WHEN n < 10000 THEN lpad(CAST(n AS VARCHAR), 4, '0') ELSE CAST(n AS VARCHAR) END, pc, paon, saon, street, locality, tc, d, c FROM fn
