-- Resales within 365 days at a gain of at least twenty percent.
WITH s AS (SELECT * FROM (SELECT replace(coalesce(paon, ''), ',', '') AS paon,
         replace(coalesce(saon, ''), ',', '') AS saon,
         replace(coalesce(street, ''), ',', '') AS street,
         replace(coalesce(locality, ''), ',', '') AS locality,
         split_part(coalesce(postcode, ''), ' ', 1) AS outcode, * EXCLUDE (paon, saon, street, locality) FROM (SELECT DISTINCT * FROM price_paid))),
o AS (
  SELECT *, lag(transaction_id) OVER w AS prev_transaction_id, lag(date_of_transfer) OVER w AS prev_date,
         lag(price) OVER w AS prev_price
  FROM s WINDOW w AS (PARTITION BY paon, saon, street, locality, outcode ORDER BY date_of_transfer, transaction_id)
), p AS (
  SELECT *, CAST(date_diff('day', CAST(substr(prev_date, 1, 10) AS DATE), CAST(substr(date_of_transfer, 1, 10) AS DATE)) AS INTEGER) AS days_between
  FROM o WHERE prev_transaction_id IS NOT NULL
)
SELECT paon, saon, street, locality, outcode, prev_transaction_id, transaction_id, prev_date, date_of_transfer,
       prev_price, price, days_between, price / prev_price - 1 AS gain
FROM p WHERE days_between <= 365 AND price >= 1.2 * prev_price
