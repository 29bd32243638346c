-- Raw sales dates by column and the reason they do not parse.
WITH v AS (
  SELECT 'sls_order_dt' AS column_name, sls_order_dt AS d FROM crm_sales_details
  UNION ALL SELECT 'sls_ship_dt', sls_ship_dt FROM crm_sales_details
  UNION ALL SELECT 'sls_due_dt', sls_due_dt FROM crm_sales_details),
c AS (
  SELECT column_name,
    CASE WHEN d IS NULL THEN 'null' WHEN d = 0 THEN 'zero'
         WHEN d < 0 OR length(CAST(d AS VARCHAR)) <> 8 THEN 'length'
         WHEN try_strptime(CAST(d AS VARCHAR), '%Y%m%d') IS NULL THEN 'invalid'
         ELSE 'ok' END AS cause
  FROM v)
SELECT column_name, cause, count(*) AS rows FROM c WHERE cause <> 'ok' GROUP BY ALL
