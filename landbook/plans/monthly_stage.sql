-- Staged form of every monthly row of district KESTRELFORD, repeats kept.
SELECT batch_month,
       concat_ws(',', replace(coalesce(paon, ''), ',', ''), replace(coalesce(saon, ''), ',', ''),
                 replace(coalesce(street, ''), ',', ''), replace(coalesce(locality, ''), ',', ''),
                 split_part(coalesce(postcode, ''), ' ', 1)) AS key,
       transaction_id AS Tran_uid, price AS Price, date_of_transfer AS Date_tran,
       coalesce(postcode, '') AS Postcode, property_type AS PType, old_new AS Old_New,
       duration AS Duration, replace(town_city, ',', '') AS Town_City, district AS District,
       county AS County, ppd_category_type AS PPD_cat, record_status AS Record_stat
FROM pp_monthly WHERE district = 'KESTRELFORD'
