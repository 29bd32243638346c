-- uses: dim_product
SELECT product_key, count(*) AS duplicate_count FROM dim_product GROUP BY product_key HAVING count(*) > 1
