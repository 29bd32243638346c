-- uses: silver_sales
-- Months with orders, counted from the month of each customer's first order.
WITH lines AS (
  SELECT sls_cust_id AS customer, date_trunc('month', sls_order_dt) AS month, sls_sales,
    date_trunc('month', min(sls_order_dt) OVER (PARTITION BY sls_cust_id)) AS cohort
  FROM silver_sales WHERE sls_order_dt IS NOT NULL AND sls_cust_id IN (SELECT cst_id FROM crm_cust_info)),
sizes AS (SELECT cohort, count(DISTINCT customer) AS n FROM lines GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later,
  any_value(n) AS cohort_customers, count(DISTINCT customer) AS active_customers,
  CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS sales_amount
FROM lines JOIN sizes USING (cohort) GROUP BY cohort, month
