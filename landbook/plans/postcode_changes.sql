-- Address keys seen under several full postcodes, in order of first appearance.
WITH s AS (
  SELECT replace(coalesce(paon, ''), ',', '') AS paon,
         replace(coalesce(saon, ''), ',', '') AS saon,
         replace(coalesce(street, ''), ',', '') AS street,
         replace(coalesce(locality, ''), ',', '') AS locality,
         split_part(coalesce(postcode, ''), ' ', 1) AS outcode, postcode, date_of_transfer || transaction_id AS o
  FROM price_paid WHERE coalesce(postcode, '') <> ''
), p AS (
  SELECT paon, saon, street, locality, outcode, postcode, min(o) AS first_o, max(o) AS last_o
  FROM s GROUP BY ALL
)
SELECT paon, saon, street, locality, outcode, count(*) AS n_postcodes,
       list(postcode ORDER BY first_o) AS postcodes, arg_min(postcode, first_o) AS first_postcode,
       arg_max(postcode, last_o) AS latest_postcode
FROM p GROUP BY paon, saon, street, locality, outcode HAVING count(*) >= 2
