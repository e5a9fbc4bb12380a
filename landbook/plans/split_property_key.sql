-- Parts of every staged key; NULL parts unless the key has exactly five.
SELECT key, value.Tran_uid AS tran_uid, CAST(len(string_split(key, ',')) AS INTEGER) AS parts,
       CASE WHEN len(string_split(key, ',')) = 5 THEN string_split(key, ',')[1] END AS paon,
       CASE WHEN len(string_split(key, ',')) = 5 THEN string_split(key, ',')[2] END AS saon,
       CASE WHEN len(string_split(key, ',')) = 5 THEN string_split(key, ',')[3] END AS street,
       CASE WHEN len(string_split(key, ',')) = 5 THEN string_split(key, ',')[4] END AS locality,
       CASE WHEN len(string_split(key, ',')) = 5 THEN string_split(key, ',')[5] END AS outcode
FROM staged_sales
