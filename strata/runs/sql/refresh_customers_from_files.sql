-- uses: replay_customer_extract_files
-- The customer dimension over the main extract and the lines that the customer files append to it.
SELECT * FROM (
  WITH crm_cust_info AS (
    SELECT * FROM main.crm_cust_info
    UNION ALL SELECT * EXCLUDE (file_name, line_no) FROM replay_customer_extract_files)
  SELECT * FROM ({dim_customers}) d) refreshed
