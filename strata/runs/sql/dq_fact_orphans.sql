-- uses: fact_sales, dim_customers, dim_product
SELECT f.*, c.customer_id, c.customer_number, c.first_name, c.last_name, c.country, c.gender, c.birthdate,
  c.create_date, p.product_id, p.product_number, p.product_name, p.category_id, p.category, p.subcategory,
  p.maintenance, p.cost, p.product_line, p.start_date
FROM fact_sales f
LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
LEFT JOIN dim_product p ON p.product_key = f.product_key
WHERE c.customer_key IS NULL OR p.product_key IS NULL
