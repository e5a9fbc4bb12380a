-- Postcode versions of each key: a new version whenever the postcode changes.
WITH s AS (SELECT * FROM (SELECT replace(coalesce(paon, ''), ',', '') AS paon,
         replace(coalesce(saon, ''), ',', '') AS saon,
         replace(coalesce(street, ''), ',', '') AS street,
         replace(coalesce(locality, ''), ',', '') AS locality,
         split_part(coalesce(postcode, ''), ' ', 1) AS outcode, * EXCLUDE (paon, saon, street, locality) FROM (SELECT DISTINCT * FROM price_paid)) WHERE coalesce(postcode, '') <> ''),
o AS (
  SELECT *, lag(postcode) OVER w AS prev_pc,
         row_number() OVER w AS rn
  FROM s WINDOW w AS (PARTITION BY paon, saon, street, locality, outcode ORDER BY date_of_transfer, transaction_id)
), v AS (
  SELECT *, sum(CASE WHEN prev_pc IS NULL OR prev_pc <> postcode THEN 1 ELSE 0 END)
              OVER (PARTITION BY paon, saon, street, locality, outcode ORDER BY rn) AS ver
  FROM o
), g AS (
  SELECT paon, saon, street, locality, outcode, ver, any_value(postcode) AS postcode,
         substr(min(date_of_transfer), 1, 10) AS valid_from, count(*) AS n_sales
  FROM v GROUP BY ALL
)
SELECT paon, saon, street, locality, outcode, postcode, valid_from,
       lead(valid_from) OVER (PARTITION BY paon, saon, street, locality, outcode ORDER BY ver) AS valid_to,
       n_sales
FROM g
