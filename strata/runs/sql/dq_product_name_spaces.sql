-- uses: silver_products
SELECT prd_nm FROM silver_products WHERE prd_nm <> trim(prd_nm, ' ')
