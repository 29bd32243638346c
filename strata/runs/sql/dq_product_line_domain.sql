-- uses: silver_products
SELECT DISTINCT prd_line FROM silver_products
