-- Category A sales beyond a factor of four from their code, type and year median.
WITH s AS (
  SELECT transaction_id, split_part(coalesce(postcode, ''), ' ', 1) AS outcode, property_type,
         substr(date_of_transfer, 1, 4) AS year, price
  FROM (SELECT DISTINCT * FROM price_paid WHERE ppd_category_type = 'A')
), k AS (SELECT * FROM s WHERE length(outcode) >= 2),
g AS (
  SELECT outcode, property_type, year, CAST(median(price) AS DOUBLE) AS group_median
  FROM k GROUP BY ALL HAVING count(*) >= 5
)
SELECT transaction_id, outcode, property_type, year, price, group_median, price / group_median AS ratio
FROM k JOIN g USING (outcode, property_type, year)
WHERE price < group_median / 4 OR price > 4 * group_median
