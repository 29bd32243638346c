-- uses: fact_sales, dim_product
-- Sales per product category and order month; a missing category or date is a group of its own.
SELECT p.category, CAST(date_trunc('month', f.order_date) AS DATE) AS order_month,
  CAST(sum(f.sales_amount) AS BIGINT) AS sales_amount, CAST(sum(f.quantity) AS BIGINT) AS quantity, count(*) AS lines
FROM fact_sales f
LEFT JOIN dim_product p ON p.product_key = f.product_key
GROUP BY ALL
