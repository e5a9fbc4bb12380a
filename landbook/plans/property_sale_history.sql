-- Every sale of each address key, ordered.
SELECT paon, saon, street, locality, outcode, count(DISTINCT transaction_id) AS n_sales,
       min(date_of_transfer) AS first_date, max(date_of_transfer) AS last_date,
       list_sort(list(DISTINCT {'date_of_transfer': date_of_transfer, 'transaction_id': transaction_id, 'price': price})) AS sales
FROM (SELECT replace(coalesce(paon, ''), ',', '') AS paon,
         replace(coalesce(saon, ''), ',', '') AS saon,
         replace(coalesce(street, ''), ',', '') AS street,
         replace(coalesce(locality, ''), ',', '') AS locality,
         split_part(coalesce(postcode, ''), ' ', 1) AS outcode, * EXCLUDE (paon, saon, street, locality) FROM (SELECT DISTINCT * FROM price_paid)) GROUP BY paon, saon, street, locality, outcode
