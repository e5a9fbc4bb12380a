-- Transaction table of a full load of district KESTRELFORD: every kept row with its ID.
WITH sales AS (
  SELECT replace(coalesce(paon, ''), ',', '') AS paon,
         replace(coalesce(saon, ''), ',', '') AS saon,
         replace(coalesce(street, ''), ',', '') AS street,
         replace(coalesce(locality, ''), ',', '') AS locality,
         split_part(coalesce(postcode, ''), ' ', 1) AS outcode, *
  FROM price_paid WHERE district = 'KESTRELFORD'
), kept AS (SELECT * FROM sales WHERE length(outcode) >= 2),
props AS (
  SELECT paon, saon, street, locality, outcode, min(date_of_transfer) AS first_date
  FROM kept GROUP BY paon, saon, street, locality, outcode
), numbered AS (
  SELECT *, row_number() OVER (
           PARTITION BY outcode ORDER BY first_date, paon, saon, street, locality) AS n
  FROM props
)
SELECT outcode || '-' || CASE WHEN n < 10000 THEN lpad(CAST(n AS VARCHAR), 4, '0') ELSE CAST(n AS VARCHAR) END AS PropertyID,
       k.transaction_id AS Tran_uid, k.price AS Price, k.date_of_transfer AS Date_Tran,
       k.property_type AS PType, k.old_new AS Old_New, k.duration AS Duration,
       k.ppd_category_type AS PPD_cat, k.record_status AS Record_stat
FROM kept k JOIN numbered p USING (paon, saon, street, locality, outcode)
