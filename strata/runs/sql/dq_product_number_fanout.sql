-- uses: dim_product
SELECT upper(rtrim(product_number, ' ')) AS product_number, count(*) AS dimension_rows
FROM dim_product GROUP BY 1 HAVING count(*) > 1
