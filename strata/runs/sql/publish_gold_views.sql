-- Rows of the star schema over the main customer extract, and over it and the batch.
WITH before AS (
  SELECT 'dim_customers' AS view_name, (SELECT count(*) FROM ({dim_customers}) t) AS n
  UNION ALL SELECT 'dim_product', (SELECT count(*) FROM ({dim_product}) t)
  UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM ({fact_sales}) t)),
later AS (
  WITH crm_cust_info AS (SELECT * FROM main.crm_cust_info UNION ALL SELECT * FROM crm_cust_batch)
  SELECT 'dim_customers' AS view_name, (SELECT count(*) FROM ({dim_customers}) t) AS n
  UNION ALL SELECT 'dim_product', (SELECT count(*) FROM ({dim_product}) t)
  UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM ({fact_sales}) t))
SELECT view_name, before.n AS rows_before, later.n AS rows_after FROM before JOIN later USING (view_name)
