-- Typed records of the well-formed lines of both dialects.
WITH l AS (
  SELECT source_file, line_no, line,
         regexp_replace(line, '[\r ]+$', '') AS s
  FROM pp_lines
), f AS (
  SELECT *, regexp_extract_all(',' || s, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS fields
  FROM l
), c AS (
  SELECT *,
         CASE WHEN regexp_matches(line, '^[ \t\n\x0B\f\r]*$') THEN 'blank'
              WHEN array_to_string(fields, ',') <> s THEN 'bad_quote'
              WHEN len(fields) <> 16 THEN 'wrong_field_count'
              WHEN NOT regexp_matches(CASE WHEN starts_with(fields[2], '"')
                                           THEN replace(substr(fields[2], 2, length(fields[2]) - 2), '""', '"')
                                           ELSE fields[2] END, '^[0-9]+$') THEN 'bad_price'
              ELSE 'valid' END AS cls
  FROM f
)
SELECT source_file, line_no,
       CASE WHEN starts_with(fields[1], '"') THEN replace(substr(fields[1], 2, length(fields[1]) - 2), '""', '"') ELSE fields[1] END AS transaction_id,
       CAST(CASE WHEN starts_with(fields[2], '"') THEN replace(substr(fields[2], 2, length(fields[2]) - 2), '""', '"') ELSE fields[2] END AS BIGINT) AS price,
       CASE WHEN starts_with(fields[3], '"') THEN replace(substr(fields[3], 2, length(fields[3]) - 2), '""', '"') ELSE fields[3] END AS date_of_transfer,
       CASE WHEN starts_with(fields[4], '"') THEN replace(substr(fields[4], 2, length(fields[4]) - 2), '""', '"') ELSE fields[4] END AS postcode,
       CASE WHEN starts_with(fields[5], '"') THEN replace(substr(fields[5], 2, length(fields[5]) - 2), '""', '"') ELSE fields[5] END AS property_type,
       CASE WHEN starts_with(fields[6], '"') THEN replace(substr(fields[6], 2, length(fields[6]) - 2), '""', '"') ELSE fields[6] END AS old_new,
       CASE WHEN starts_with(fields[7], '"') THEN replace(substr(fields[7], 2, length(fields[7]) - 2), '""', '"') ELSE fields[7] END AS duration,
       CASE WHEN starts_with(fields[8], '"') THEN replace(substr(fields[8], 2, length(fields[8]) - 2), '""', '"') ELSE fields[8] END AS paon,
       CASE WHEN starts_with(fields[9], '"') THEN replace(substr(fields[9], 2, length(fields[9]) - 2), '""', '"') ELSE fields[9] END AS saon,
       CASE WHEN starts_with(fields[10], '"') THEN replace(substr(fields[10], 2, length(fields[10]) - 2), '""', '"') ELSE fields[10] END AS street,
       CASE WHEN starts_with(fields[11], '"') THEN replace(substr(fields[11], 2, length(fields[11]) - 2), '""', '"') ELSE fields[11] END AS locality,
       CASE WHEN starts_with(fields[12], '"') THEN replace(substr(fields[12], 2, length(fields[12]) - 2), '""', '"') ELSE fields[12] END AS town_city,
       CASE WHEN starts_with(fields[13], '"') THEN replace(substr(fields[13], 2, length(fields[13]) - 2), '""', '"') ELSE fields[13] END AS district,
       CASE WHEN starts_with(fields[14], '"') THEN replace(substr(fields[14], 2, length(fields[14]) - 2), '""', '"') ELSE fields[14] END AS county,
       CASE WHEN starts_with(fields[15], '"') THEN replace(substr(fields[15], 2, length(fields[15]) - 2), '""', '"') ELSE fields[15] END AS ppd_category_type,
       CASE WHEN starts_with(fields[16], '"') THEN replace(substr(fields[16], 2, length(fields[16]) - 2), '""', '"') ELSE fields[16] END AS record_status
FROM c WHERE cls = 'valid'
