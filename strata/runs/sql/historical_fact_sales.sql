-- The latest version of each sales line beside its customer's period on the order date.
WITH lines AS ({incremental_silver_sales}), periods AS ({customer_history}),
firsts AS (SELECT customer_id, min(start_date) AS first_start FROM periods GROUP BY customer_id)
SELECT sls_ord_num AS order_number, sls_line_num AS line_number, sls_prd_key AS product_number, sls_cust_id AS customer_id,
  sls_order_dt AS order_date, sls_sales AS sales_amount, sls_quantity AS quantity, sls_price AS price,
  p.start_date AS version_start, p.marital_status, p.gender, p.country
FROM lines LEFT JOIN firsts f ON f.customer_id = sls_cust_id
LEFT JOIN periods p ON p.customer_id = sls_cust_id AND greatest(sls_order_dt, first_start) >= p.start_date
  AND (p.end_date IS NULL OR greatest(sls_order_dt, first_start) <= p.end_date) AND sls_order_dt IS NOT NULL
