-- Rows the contact upsert updates, inserts and leaves unchanged.
WITH sk AS (SELECT DISTINCT customerid FROM cust_contact_updates WHERE customerid IS NOT NULL),
tk AS (SELECT DISTINCT customerid FROM cust_contacts WHERE customerid IS NOT NULL)
SELECT 'updated' AS action, count(*) AS rows FROM cust_contacts WHERE customerid IN (SELECT customerid FROM sk)
UNION ALL
SELECT 'inserted', count(*) FROM cust_contact_updates WHERE customerid IS NULL OR customerid NOT IN (SELECT customerid FROM tk)
UNION ALL
SELECT 'unchanged', count(*) FROM cust_contacts WHERE customerid IS NULL OR customerid NOT IN (SELECT customerid FROM sk)
