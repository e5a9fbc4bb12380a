-- Distinct stored transactions with their property's address when it is unambiguous.
WITH t AS (SELECT DISTINCT * FROM transaction_store),
p AS (SELECT DISTINCT * FROM property_store),
c AS (
  SELECT PropertyID, count(*) AS n, any_value(Postcode) AS Postcode, any_value(PAON) AS PAON, any_value(SAON) AS SAON,
         any_value(Street) AS Street, any_value(Locality) AS Locality, any_value(TownCity) AS TownCity,
         any_value(District) AS District, any_value(County) AS County
  FROM p GROUP BY PropertyID
)
SELECT t.*, coalesce(c.n, 0) AS n_property_rows,
       CASE WHEN c.n = 1 THEN c.Postcode END AS Postcode, CASE WHEN c.n = 1 THEN c.PAON END AS PAON,
       CASE WHEN c.n = 1 THEN c.SAON END AS SAON, CASE WHEN c.n = 1 THEN c.Street END AS Street,
       CASE WHEN c.n = 1 THEN c.Locality END AS Locality, CASE WHEN c.n = 1 THEN c.TownCity END AS TownCity,
       CASE WHEN c.n = 1 THEN c.District END AS District, CASE WHEN c.n = 1 THEN c.County END AS County
FROM t LEFT JOIN c USING (PropertyID)
