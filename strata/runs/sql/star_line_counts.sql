-- uses: fact_sales, dim_customers, dim_product
-- Fact lines by customer country, product line and order year.
SELECT c.country, p.product_line, CAST(year(f.order_date) AS INTEGER) AS order_year, count(*) AS lines
FROM fact_sales f
LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
LEFT JOIN dim_product p ON p.product_key = f.product_key
GROUP BY ALL
