-- Every pair of products that share an order, counted by a self join.
WITH items AS (
  SELECT DISTINCT upper(rtrim(sls_ord_num, ' ')) AS ord, upper(rtrim(sls_prd_key, ' ')) AS product
  FROM crm_sales_details WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL),
held AS (SELECT product, count(*) AS orders FROM items GROUP BY product),
pairs AS (
  SELECT x.product AS product_number, y.product AS companion_number, count(*) AS orders_together
  FROM items x JOIN items y ON x.ord = y.ord AND x.product <> y.product GROUP BY ALL)
SELECT product_number,
  CAST(row_number() OVER (PARTITION BY product_number ORDER BY orders_together DESC, companion_number) AS INTEGER) AS companion_rank,
  companion_number, orders_together,
  CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT ord) FROM items)
    / (CAST(p.orders AS DOUBLE) * c.orders) AS lift
FROM pairs JOIN held p ON p.product = product_number JOIN held c ON c.product = companion_number
QUALIFY companion_rank <= 5
