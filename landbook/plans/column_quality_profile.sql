-- Nulls, empties, blanks, distinct values and longest value per column.
SELECT 'transaction_id' AS column_name, count(*) AS n_rows, count(*) - count(transaction_id) AS n_null,
       count(*) FILTER (WHERE CAST(transaction_id AS VARCHAR) = '') AS n_empty,
       count(*) FILTER (WHERE CAST(transaction_id AS VARCHAR) <> '' AND regexp_matches(CAST(transaction_id AS VARCHAR), '^[ \t\n\x0B\f\r]+$')) AS n_blank,
       count(DISTINCT transaction_id) AS n_distinct, CAST(coalesce(max(length(CAST(transaction_id AS VARCHAR))), 0) AS INTEGER) AS max_length
FROM price_paid
UNION ALL
SELECT 'price' AS column_name, count(*) AS n_rows, count(*) - count(price) AS n_null,
       count(*) FILTER (WHERE CAST(price AS VARCHAR) = '') AS n_empty,
       count(*) FILTER (WHERE CAST(price AS VARCHAR) <> '' AND regexp_matches(CAST(price AS VARCHAR), '^[ \t\n\x0B\f\r]+$')) AS n_blank,
       count(DISTINCT price) AS n_distinct, CAST(coalesce(max(length(CAST(price AS VARCHAR))), 0) AS INTEGER) AS max_length
FROM price_paid
UNION ALL
SELECT 'date_of_transfer' AS column_name, count(*) AS n_rows, count(*) - count(date_of_transfer) AS n_null,
       count(*) FILTER (WHERE CAST(date_of_transfer AS VARCHAR) = '') AS n_empty,
       count(*) FILTER (WHERE CAST(date_of_transfer AS VARCHAR) <> '' AND regexp_matches(CAST(date_of_transfer AS VARCHAR), '^[ \t\n\x0B\f\r]+$')) AS n_blank,
       count(DISTINCT date_of_transfer) AS n_distinct, CAST(coalesce(max(length(CAST(date_of_transfer AS VARCHAR))), 0) AS INTEGER) AS max_length
FROM price_paid
UNION ALL
SELECT 'postcode' AS column_name, count(*) AS n_rows, count(*) - count(postcode) AS n_null,
       count(*) FILTER (WHERE CAST(postcode AS VARCHAR) = '') AS n_empty,
       count(*) FILTER (WHERE CAST(postcode AS VARCHAR) <> '' AND regexp_matches(CAST(postcode AS VARCHAR), '^[ \t\n\x0B\f\r]+$')) AS n_blank,
       count(DISTINCT postcode) AS n_distinct, CAST(coalesce(max(length(CAST(postcode AS VARCHAR))), 0) AS INTEGER) AS max_length
FROM price_paid
UNION ALL
SELECT 'property_type' AS column_name, count(*) AS n_rows, count(*) - count(property_type) AS n_null,
       count(*) FILTER (WHERE CAST(property_type AS VARCHAR) = '') AS n_empty,
       count(*) FILTER (WHERE CAST(property_type AS VARCHAR) <> '' AND regexp_matches(CAST(property_type AS VARCHAR), '^[ \t\n\x0B\f\r]+$')) AS n_blank,
       count(DISTINCT property_type) AS n_distinct, CAST(coalesce(max(length(CAST(property_type AS VARCHAR))), 0) AS INTEGER) AS max_length
FROM price_paid
UNION ALL
SELECT 'old_new' AS column_name, count(*) AS n_rows, count(*) - count(old_new) AS n_null,
       count(*) FILTER (WHERE CAST(old_new AS VARCHAR) = '') AS n_empty,
       count(*) FILTER (WHERE CAST(old_new AS VARCHAR) <> '' AND regexp_matches(CAST(old_new AS VARCHAR), '^[ \t\n\x0B\f\r]+$')) AS n_blank,
       count(DISTINCT old_new) AS n_distinct, CAST(coalesce(max(length(CAST(old_new AS VARCHAR))), 0) AS INTEGER) AS max_length
FROM price_paid
UNION ALL
SELECT 'duration' AS column_name, count(*) AS n_rows, count(*) - count(duration) AS n_null,
       count(*) FILTER (WHERE CAST(duration AS VARCHAR) = '') AS n_empty,
       count(*) FILTER (WHERE CAST(duration AS VARCHAR) <> '' AND regexp_matches(CAST(duration AS VARCHAR), '^[ \t\n\x0B\f\r]+$')) AS n_blank,
       count(DISTINCT duration) AS n_distinct, CAST(coalesce(max(length(CAST(duration AS VARCHAR))), 0) AS INTEGER) AS max_length
FROM price_paid
UNION ALL
SELECT 'paon' AS column_name, count(*) AS n_rows, count(*) - count(paon) AS n_null,
       count(*) FILTER (WHERE CAST(paon AS VARCHAR) = '') AS n_empty,
       count(*) FILTER (WHERE CAST(paon AS VARCHAR) <> '' AND regexp_matches(CAST(paon AS VARCHAR), '^[ \t\n\x0B\f\r]+$')) AS n_blank,
       count(DISTINCT paon) AS n_distinct, CAST(coalesce(max(length(CAST(paon AS VARCHAR))), 0) AS INTEGER) AS max_length
FROM price_paid
UNION ALL
SELECT 'saon' AS column_name, count(*) AS n_rows, count(*) - count(saon) AS n_null,
       count(*) FILTER (WHERE CAST(saon AS VARCHAR) = '') AS n_empty,
       count(*) FILTER (WHERE CAST(saon AS VARCHAR) <> '' AND regexp_matches(CAST(saon AS VARCHAR), '^[ \t\n\x0B\f\r]+$')) AS n_blank,
       count(DISTINCT saon) AS n_distinct, CAST(coalesce(max(length(CAST(saon AS VARCHAR))), 0) AS INTEGER) AS max_length
FROM price_paid
UNION ALL
SELECT 'street' AS column_name, count(*) AS n_rows, count(*) - count(street) AS n_null,
       count(*) FILTER (WHERE CAST(street AS VARCHAR) = '') AS n_empty,
       count(*) FILTER (WHERE CAST(street AS VARCHAR) <> '' AND regexp_matches(CAST(street AS VARCHAR), '^[ \t\n\x0B\f\r]+$')) AS n_blank,
       count(DISTINCT street) AS n_distinct, CAST(coalesce(max(length(CAST(street AS VARCHAR))), 0) AS INTEGER) AS max_length
FROM price_paid
UNION ALL
SELECT 'locality' AS column_name, count(*) AS n_rows, count(*) - count(locality) AS n_null,
       count(*) FILTER (WHERE CAST(locality AS VARCHAR) = '') AS n_empty,
       count(*) FILTER (WHERE CAST(locality AS VARCHAR) <> '' AND regexp_matches(CAST(locality AS VARCHAR), '^[ \t\n\x0B\f\r]+$')) AS n_blank,
       count(DISTINCT locality) AS n_distinct, CAST(coalesce(max(length(CAST(locality AS VARCHAR))), 0) AS INTEGER) AS max_length
FROM price_paid
UNION ALL
SELECT 'town_city' AS column_name, count(*) AS n_rows, count(*) - count(town_city) AS n_null,
       count(*) FILTER (WHERE CAST(town_city AS VARCHAR) = '') AS n_empty,
       count(*) FILTER (WHERE CAST(town_city AS VARCHAR) <> '' AND regexp_matches(CAST(town_city AS VARCHAR), '^[ \t\n\x0B\f\r]+$')) AS n_blank,
       count(DISTINCT town_city) AS n_distinct, CAST(coalesce(max(length(CAST(town_city AS VARCHAR))), 0) AS INTEGER) AS max_length
FROM price_paid
UNION ALL
SELECT 'district' AS column_name, count(*) AS n_rows, count(*) - count(district) AS n_null,
       count(*) FILTER (WHERE CAST(district AS VARCHAR) = '') AS n_empty,
       count(*) FILTER (WHERE CAST(district AS VARCHAR) <> '' AND regexp_matches(CAST(district AS VARCHAR), '^[ \t\n\x0B\f\r]+$')) AS n_blank,
       count(DISTINCT district) AS n_distinct, CAST(coalesce(max(length(CAST(district AS VARCHAR))), 0) AS INTEGER) AS max_length
FROM price_paid
UNION ALL
SELECT 'county' AS column_name, count(*) AS n_rows, count(*) - count(county) AS n_null,
       count(*) FILTER (WHERE CAST(county AS VARCHAR) = '') AS n_empty,
       count(*) FILTER (WHERE CAST(county AS VARCHAR) <> '' AND regexp_matches(CAST(county AS VARCHAR), '^[ \t\n\x0B\f\r]+$')) AS n_blank,
       count(DISTINCT county) AS n_distinct, CAST(coalesce(max(length(CAST(county AS VARCHAR))), 0) AS INTEGER) AS max_length
FROM price_paid
UNION ALL
SELECT 'ppd_category_type' AS column_name, count(*) AS n_rows, count(*) - count(ppd_category_type) AS n_null,
       count(*) FILTER (WHERE CAST(ppd_category_type AS VARCHAR) = '') AS n_empty,
       count(*) FILTER (WHERE CAST(ppd_category_type AS VARCHAR) <> '' AND regexp_matches(CAST(ppd_category_type AS VARCHAR), '^[ \t\n\x0B\f\r]+$')) AS n_blank,
       count(DISTINCT ppd_category_type) AS n_distinct, CAST(coalesce(max(length(CAST(ppd_category_type AS VARCHAR))), 0) AS INTEGER) AS max_length
FROM price_paid
UNION ALL
SELECT 'record_status' AS column_name, count(*) AS n_rows, count(*) - count(record_status) AS n_null,
       count(*) FILTER (WHERE CAST(record_status AS VARCHAR) = '') AS n_empty,
       count(*) FILTER (WHERE CAST(record_status AS VARCHAR) <> '' AND regexp_matches(CAST(record_status AS VARCHAR), '^[ \t\n\x0B\f\r]+$')) AS n_blank,
       count(DISTINCT record_status) AS n_distinct, CAST(coalesce(max(length(CAST(record_status AS VARCHAR))), 0) AS INTEGER) AS max_length
FROM price_paid
