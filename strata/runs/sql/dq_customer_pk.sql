-- uses: silver_customers
SELECT cst_id, count(*) AS cnt FROM silver_customers GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
