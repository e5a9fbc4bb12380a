-- Distinct stored transactions whose PropertyID is not stored.
SELECT DISTINCT * FROM transaction_store t
WHERE NOT EXISTS (SELECT 1 FROM property_store p WHERE p.PropertyID = t.PropertyID)
