-- The latest sale of every address key.
SELECT paon, saon, street, locality, outcode, count(DISTINCT transaction_id) AS n_sales,
       arg_max(transaction_id, date_of_transfer || transaction_id) AS transaction_id,
       max(date_of_transfer) AS date_of_transfer,
       arg_max(price, date_of_transfer || transaction_id) AS price,
       arg_max(coalesce(postcode, ''), date_of_transfer || transaction_id) AS postcode,
       arg_max(property_type, date_of_transfer || transaction_id) AS property_type
FROM (SELECT replace(coalesce(paon, ''), ',', '') AS paon,
         replace(coalesce(saon, ''), ',', '') AS saon,
         replace(coalesce(street, ''), ',', '') AS street,
         replace(coalesce(locality, ''), ',', '') AS locality,
         split_part(coalesce(postcode, ''), ' ', 1) AS outcode, * EXCLUDE (paon, saon, street, locality) FROM (SELECT DISTINCT * FROM price_paid)) GROUP BY paon, saon, street, locality, outcode
