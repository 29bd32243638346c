-- Batch rows dated strictly after the target's latest creation date (1900-01-01 if none).
SELECT * FROM crm_cust_batch
WHERE cst_create_date > coalesce((SELECT max(cst_create_date) FROM crm_cust_info), DATE '1900-01-01')
