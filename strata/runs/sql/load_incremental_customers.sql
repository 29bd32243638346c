-- uses: incremental_new_customers
SELECT * FROM crm_cust_info
UNION ALL
SELECT * FROM incremental_new_customers
