-- The sales of each month after every load, from the lines known by then, and their change from load to load.
WITH lines AS (
  SELECT DISTINCT load_date, sls_ord_num, sls_line_num,
    CASE WHEN sls_order_dt <> 0 AND length(CAST(sls_order_dt AS VARCHAR)) = 8
         THEN CAST(date_trunc('month', try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d')) AS DATE) END AS order_month,
    coalesce(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                       OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                  THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                  ELSE sls_sales END, 0) AS amount
  FROM crm_sales_loads),
firsts AS (SELECT sls_ord_num, sls_line_num, min(load_date) AS first_load FROM lines GROUP BY ALL),
earlier AS (
  SELECT n.load_date, o.order_month, o.amount
  FROM lines n JOIN lines o ON o.sls_ord_num = n.sls_ord_num AND o.sls_line_num = n.sls_line_num AND o.load_date < n.load_date
  QUALIFY row_number() OVER (PARTITION BY n.load_date, n.sls_ord_num, n.sls_line_num ORDER BY o.load_date DESC) = 1),
changes AS (
  SELECT load_date, order_month, load_date = first_load AS is_new, 1 AS sent, amount FROM lines JOIN firsts USING (sls_ord_num, sls_line_num)
  UNION ALL SELECT load_date, order_month, false, 0, -amount FROM earlier)
SELECT load_date, order_month,
  CAST(count(*) FILTER (is_new) AS BIGINT) AS new_lines, CAST(coalesce(sum(amount) FILTER (is_new), 0) AS BIGINT) AS new_amount,
  CAST(coalesce(sum(sent) FILTER (NOT is_new), 0) AS BIGINT) AS resent_lines,
  CAST(coalesce(sum(amount) FILTER (NOT is_new), 0) AS BIGINT) AS corrected_amount
FROM changes GROUP BY load_date, order_month
