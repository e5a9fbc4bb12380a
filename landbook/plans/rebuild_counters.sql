-- Counters raised to the highest stored number of each outward code.
WITH s AS (
  SELECT regexp_extract(PropertyID, '^(.*)-[^-]*$', 1) AS outcode,
         max(TRY_CAST(split_part(PropertyID, '-', -1) AS BIGINT)) AS stored_max
  FROM property_store WHERE PropertyID LIKE '%-%' GROUP BY 1
)
SELECT outcode, c.last_seq AS counter, s.stored_max, greatest(c.last_seq, s.stored_max) AS last_seq_new,
       (c.last_seq IS NULL OR c.last_seq < s.stored_max) AS drift
FROM id_counters c FULL OUTER JOIN s USING (outcode)
