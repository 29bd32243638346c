-- uses: silver_customers, silver_demographics, silver_locations
SELECT c.cst_id AS customer_id, c.cst_key AS customer_number,
  (SELECT count(*) FROM silver_demographics d WHERE upper(rtrim(d.cid, ' ')) = upper(rtrim(c.cst_key, ' '))) AS demographic_rows,
  (SELECT count(*) FROM silver_locations l WHERE upper(rtrim(l.cid, ' ')) = upper(rtrim(c.cst_key, ' '))) AS location_rows
FROM silver_customers c
WHERE demographic_rows > 1 OR location_rows > 1
