-- Customers numbered by the load that first named them, then by id.
SELECT cst_id AS customer_id, row_number() OVER (ORDER BY min(load_date), cst_id) AS customer_key,
  min(load_date) AS first_load_date
FROM crm_cust_loads WHERE cst_id IS NOT NULL GROUP BY cst_id
