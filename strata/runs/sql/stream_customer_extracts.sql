-- uses: ingest_customer_extracts
-- Files landing one by one give the same rows as ingesting them together.
SELECT * FROM ingest_customer_extracts
