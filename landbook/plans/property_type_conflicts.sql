-- Address keys whose sales carry several property types.
SELECT paon, saon, street, locality, outcode, list_sort(list(DISTINCT property_type)) AS types,
       count(DISTINCT transaction_id) AS n_sales,
       arg_max(property_type, date_of_transfer || transaction_id) AS latest_type
FROM (SELECT replace(coalesce(paon, ''), ',', '') AS paon,
         replace(coalesce(saon, ''), ',', '') AS saon,
         replace(coalesce(street, ''), ',', '') AS street,
         replace(coalesce(locality, ''), ',', '') AS locality,
         split_part(coalesce(postcode, ''), ' ', 1) AS outcode, * EXCLUDE (paon, saon, street, locality) FROM (SELECT DISTINCT * FROM price_paid)) GROUP BY paon, saon, street, locality, outcode
HAVING count(DISTINCT property_type) > 1
