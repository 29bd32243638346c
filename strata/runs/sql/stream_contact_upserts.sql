-- Contacts after streamed changes: each key takes its latest change (NULL dates lose; ties by the other
-- columns), new keys are inserted once, NULL-key changes are all inserted.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customerid
      ORDER BY updatedate DESC NULLS LAST, name ASC NULLS FIRST, email ASC NULLS FIRST) AS rn
    FROM cust_contact_updates WHERE customerid IS NOT NULL) x WHERE rn = 1)
SELECT t.customerid,
  CASE WHEN s.customerid IS NOT NULL THEN s.name ELSE t.name END AS name,
  CASE WHEN s.customerid IS NOT NULL THEN s.email ELSE t.email END AS email,
  CASE WHEN s.customerid IS NOT NULL THEN s.updatedate ELSE t.updatedate END AS updatedate
FROM cust_contacts t LEFT JOIN latest s ON s.customerid = t.customerid
UNION ALL
SELECT customerid, name, email, updatedate FROM latest
WHERE customerid NOT IN (SELECT customerid FROM cust_contacts WHERE customerid IS NOT NULL)
UNION ALL
SELECT * FROM cust_contact_updates WHERE customerid IS NULL
