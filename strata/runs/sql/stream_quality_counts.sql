-- uses: silver_sales
-- Final values of the running sales rule counts.
SELECT 'raw_due_date' AS check_name, count(*) AS rows FROM crm_sales_details
WHERE sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8 OR sls_due_dt > 20500101 OR sls_due_dt < 19000101
UNION ALL
SELECT 'date_order', count(*) FROM silver_sales WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
UNION ALL
SELECT 'sales_identity', count(*) FROM silver_sales
WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
   OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * sls_price
