-- uses: silver_sales, silver_products
-- Every line with the cost of the version valid on its order date, summed by product and year.
WITH lines AS (
  SELECT upper(rtrim(s.sls_prd_key, ' ')) AS product_number, year(s.sls_order_dt) AS order_year, s.sls_sales, s.sls_quantity,
    (SELECT p.prd_cost FROM silver_products p
     WHERE upper(rtrim(p.prd_key, ' ')) = upper(rtrim(s.sls_prd_key, ' ')) AND s.sls_order_dt >= p.prd_start_dt
       AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)
     ORDER BY p.prd_start_dt DESC, p.prd_id DESC NULLS LAST, p.prd_cost DESC NULLS LAST LIMIT 1) AS cost
  FROM silver_sales s),
costed AS (SELECT *, cost IS NOT NULL AND sls_quantity IS NOT NULL AND sls_sales IS NOT NULL AS whole FROM lines)
SELECT product_number, order_year, count(*) AS lines, count(*) FILTER (NOT whole) AS uncosted_lines,
  CAST(coalesce(sum(sls_sales) FILTER (whole), 0) AS BIGINT) AS sales_amount,
  CAST(coalesce(sum(CAST(sls_quantity AS BIGINT) * cost) FILTER (whole), 0) AS BIGINT) AS cost_amount,
  CAST(coalesce(sum(sls_sales - CAST(sls_quantity AS BIGINT) * cost) FILTER (whole), 0) AS BIGINT) AS margin
FROM costed GROUP BY product_number, order_year
