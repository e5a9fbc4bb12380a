-- Late registrations per monthly file, in whole months.
WITH m AS (
  SELECT batch_month,
         (CAST(substr(batch_month, 1, 4) AS INTEGER) * 12 + CAST(substr(batch_month, 6, 2) AS INTEGER))
       - (CAST(substr(date_of_transfer, 1, 4) AS INTEGER) * 12 + CAST(substr(date_of_transfer, 6, 2) AS INTEGER)) AS lag
  FROM pp_monthly
)
SELECT batch_month, count(*) AS n_rows, count(*) FILTER (WHERE lag >= 1) AS n_late,
       count(*) FILTER (WHERE lag >= 3) AS n_late_3m, count(*) FILTER (WHERE lag < 0) AS n_future,
       CAST(max(lag) AS INTEGER) AS max_lag_months
FROM m GROUP BY batch_month
