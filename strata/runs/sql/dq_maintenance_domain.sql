-- uses: silver_categories
SELECT DISTINCT maintenance FROM silver_categories
