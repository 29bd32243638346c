-- The latest version of each sales line, cleansed as all sales lines are.
SELECT sls_ord_num, sls_line_num, load_date, sls_prd_key, sls_cust_id,
  CASE WHEN sls_order_dt <> 0 AND length(CAST(sls_order_dt AS VARCHAR)) = 8
       THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
  CASE WHEN sls_ship_dt <> 0 AND length(CAST(sls_ship_dt AS VARCHAR)) = 8
       THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
  CASE WHEN sls_due_dt <> 0 AND length(CAST(sls_due_dt AS VARCHAR)) = 8
       THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
  CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                 OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
            THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
            ELSE sls_sales END AS INTEGER) AS sls_sales,
  sls_quantity,
  CASE WHEN sls_price > 0 THEN sls_price
       ELSE CAST(trunc(CAST(sls_sales AS DOUBLE) / nullif(sls_quantity, 0)) AS INTEGER) END AS sls_price,
  TIMESTAMP '2026-07-01 00:00:00' AS dwh_create_date
FROM (SELECT DISTINCT * FROM crm_sales_loads
      QUALIFY rank() OVER (PARTITION BY sls_ord_num, sls_line_num ORDER BY load_date DESC) = 1) latest
