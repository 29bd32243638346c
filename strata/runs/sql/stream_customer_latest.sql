-- uses: silver_customers
-- The maintained table equals silver customers without the load stamp.
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date FROM silver_customers
