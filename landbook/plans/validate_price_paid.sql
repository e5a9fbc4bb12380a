-- Records breaking a field rule with the sorted list of rules broken.
WITH d AS (SELECT DISTINCT * FROM price_paid),
r AS (
  SELECT transaction_id, list_filter([
    CASE WHEN price IS NULL OR price < 1 THEN 'bad_price' END,
    CASE WHEN NOT coalesce(regexp_matches(date_of_transfer, '^[0-9]{4}-[0-9]{2}-[0-9]{2} 00:00$')
              AND TRY_CAST(substr(date_of_transfer, 1, 10) AS DATE) IS NOT NULL, false) THEN 'bad_date' END,
    CASE WHEN property_type IS NULL OR property_type NOT IN ('D', 'S', 'T', 'F', 'O') THEN 'bad_type' END,
    CASE WHEN old_new IS NULL OR old_new NOT IN ('Y', 'N') THEN 'bad_old_new' END,
    CASE WHEN duration IS NULL OR duration NOT IN ('F', 'L', 'U') THEN 'bad_duration' END,
    CASE WHEN ppd_category_type IS NULL OR ppd_category_type NOT IN ('A', 'B') THEN 'bad_category' END,
    CASE WHEN record_status IS NULL OR record_status NOT IN ('A', 'C', 'D') THEN 'bad_status' END,
    CASE WHEN coalesce(postcode, '') = '' THEN 'missing_postcode' END,
    CASE WHEN postcode <> '' AND NOT regexp_matches(postcode, '^[A-Z]{1,2}[0-9][A-Z0-9]? [0-9][A-Z]{2}$') THEN 'bad_postcode' END,
    CASE WHEN regexp_matches(concat_ws('', transaction_id, date_of_transfer, postcode, property_type, old_new,
              duration, paon, saon, street, locality, town_city, district, county, ppd_category_type, record_status),
              '[^\x20-\x7E]') THEN 'non_ascii' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM d
)
SELECT transaction_id, list_sort(list_distinct(flatten(list(reasons)))) AS reasons
FROM r WHERE len(reasons) > 0 GROUP BY transaction_id
