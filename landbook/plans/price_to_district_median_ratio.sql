-- Each category A sale's price over its district-month median.
WITH s AS (SELECT *, substr(date_of_transfer, 1, 7) AS month FROM (SELECT DISTINCT * FROM price_paid WHERE ppd_category_type = 'A')),
m AS (SELECT district, month, CAST(median(price) AS DOUBLE) AS med FROM s GROUP BY ALL)
SELECT transaction_id, district, month, price, med AS district_month_median, price / med AS ratio
FROM s JOIN m USING (district, month)
