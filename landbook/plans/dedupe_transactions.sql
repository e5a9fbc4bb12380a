-- Each distinct historical row once.
SELECT DISTINCT * FROM price_paid
