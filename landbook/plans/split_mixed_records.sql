-- Property and transaction rows routed by whether Tran_uid is set.
SELECT 'property' AS kind, PropertyID, CAST(NULL AS VARCHAR) AS Tran_uid FROM property_store
UNION ALL
SELECT CASE WHEN Tran_uid IS NOT NULL THEN 'transaction' ELSE 'property' END, PropertyID, Tran_uid
FROM transaction_store
