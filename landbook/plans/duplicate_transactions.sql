-- Transaction ids in several rows and whether those rows are identical.
WITH r AS (SELECT *, count(*) AS copies FROM price_paid GROUP BY ALL)
SELECT transaction_id, sum(copies) AS n_rows, count(*) = 1 AS identical
FROM r GROUP BY transaction_id HAVING sum(copies) >= 2
