"""Baselines the learned models must match or beat, written in DuckDB SQL."""

HEDONIC_BASELINE = """
WITH train AS (
  SELECT DISTINCT * FROM price_paid
  WHERE ppd_category_type = 'A' AND substr(date_of_transfer, 1, 4) BETWEEN '2018' AND '2022'
    AND price >= 10000
), recent AS (
  SELECT split_part(coalesce(postcode, ''), ' ', 1) AS outcode, district, property_type, price
  FROM train WHERE substr(date_of_transfer, 1, 4) IN ('2021', '2022')
), by_oc AS (SELECT outcode, property_type, median(price) AS m FROM recent GROUP BY ALL),
by_d AS (SELECT district, property_type, median(price) AS m FROM recent GROUP BY ALL),
overall AS (SELECT median(price) AS m FROM recent),
targets AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) AS r
    FROM pp_monthly WHERE record_status = 'A') WHERE r = 1
)
SELECT t.transaction_id, t.price,
       coalesce(o.m, d.m, (SELECT m FROM overall)) AS baseline
FROM targets t
LEFT JOIN by_oc o ON o.outcode = split_part(coalesce(t.postcode, ''), ' ', 1) AND o.property_type = t.property_type
LEFT JOIN by_d d ON d.district = t.district AND d.property_type = t.property_type
"""

TYPE_BASELINE = """
WITH hist AS (
  SELECT split_part(coalesce(postcode, ''), ' ', 1) AS outcode, property_type
  FROM (SELECT DISTINCT * FROM price_paid) WHERE property_type <> 'F'
), counts AS (
  SELECT outcode, property_type, count(*) AS n FROM hist GROUP BY ALL
), best AS (
  SELECT outcode, arg_min(property_type, (-n, property_type)) AS t FROM counts GROUP BY outcode
), targets AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at) AS r
    FROM pp_monthly) WHERE r = 1
)
SELECT x.transaction_id, x.property_type,
       CASE WHEN replace(coalesce(x.saon, ''), ',', '') <> '' THEN 'F' ELSE coalesce(b.t, 'T') END AS baseline
FROM targets x LEFT JOIN best b ON b.outcode = split_part(coalesce(x.postcode, ''), ' ', 1)
"""
