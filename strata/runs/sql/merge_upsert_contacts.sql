-- Contacts after the upsert: matched rows take the change, new keys are inserted, nothing is deleted.
SELECT t.customerid,
  CASE WHEN s.customerid IS NOT NULL THEN s.name ELSE t.name END AS name,
  CASE WHEN s.customerid IS NOT NULL THEN s.email ELSE t.email END AS email,
  CASE WHEN s.customerid IS NOT NULL THEN s.updatedate ELSE t.updatedate END AS updatedate
FROM cust_contacts t
LEFT JOIN cust_contact_updates s ON s.customerid = t.customerid
UNION ALL
SELECT s.* FROM cust_contact_updates s
WHERE s.customerid IS NULL OR s.customerid NOT IN (SELECT customerid FROM cust_contacts WHERE customerid IS NOT NULL)
