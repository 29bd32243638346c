-- uses: silver_sales, fact_sales
SELECT (SELECT count(*) FROM crm_sales_details) AS bronze_rows,
  (SELECT count(*) FROM silver_sales) AS silver_rows,
  (SELECT count(*) FROM fact_sales) AS fact_rows,
  (SELECT count(*) FROM fact_sales) - (SELECT count(*) FROM silver_sales) AS extra_fact_rows,
  (SELECT count(*) FROM fact_sales WHERE product_key IS NULL) AS missing_product_key,
  (SELECT count(*) FROM fact_sales WHERE customer_key IS NULL) AS missing_customer_key
