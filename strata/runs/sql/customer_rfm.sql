-- uses: silver_sales
-- Scores from the number of customers with a strictly worse value.
WITH totals AS (
  SELECT sls_cust_id AS customer_id, CAST(DATE '2026-07-01' - max(sls_order_dt) AS INTEGER) AS recency_days,
    count(DISTINCT upper(rtrim(sls_ord_num, ' '))) AS orders, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS sales_amount
  FROM silver_sales WHERE sls_cust_id IN (SELECT cst_id FROM crm_cust_info) GROUP BY sls_cust_id)
SELECT *,
  CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY sales_amount) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM totals
