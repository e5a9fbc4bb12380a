-- Stored (PropertyID, Postcode) pairs whose postcode occurs in a batch of district KESTRELFORD.
SELECT DISTINCT m.batch_month, p.PropertyID, p.Postcode
FROM property_store p JOIN (SELECT DISTINCT batch_month, postcode FROM pp_monthly
                            WHERE district = 'KESTRELFORD') m ON m.postcode = p.Postcode
WHERE p.Postcode <> ''
