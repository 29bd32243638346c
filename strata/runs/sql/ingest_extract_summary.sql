-- Per extract file: data lines, bad lines, loaded lines and status.
SELECT * FROM (
(WITH l AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS t FROM extract_lines
  WHERE starts_with(file_name, 'source_crm/cust_info_')),
f AS (SELECT *, string_split(t, ',') AS a FROM l WHERE true),
v AS (SELECT file_name, line_no, line, t, len(a) AS n,
    nullif(a[1], '') AS c1,
    nullif(a[2], '') AS c2,
    nullif(a[3], '') AS c3,
    nullif(a[4], '') AS c4,
    nullif(a[5], '') AS c5,
    nullif(a[6], '') AS c6,
    nullif(a[7], '') AS c7
  FROM f),
p AS (SELECT *,
    CASE WHEN regexp_matches(c1, '^-?[0-9]+$') THEN try_cast(c1 AS BIGINT) END AS cst_id,
    c2 AS cst_key,
    c3 AS cst_firstname,
    c4 AS cst_lastname,
    c5 AS cst_marital_status,
    c6 AS cst_gndr,
    CASE WHEN regexp_matches(c7, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(c7, '%Y-%m-%d') AS DATE) END AS cst_create_date
  FROM v),
b AS (SELECT *, (
    n <> 7
    OR (c1 IS NOT NULL AND cst_id IS NULL)
    OR coalesce(length(c2) > 50, false)
    OR coalesce(length(c3) > 50, false)
    OR coalesce(length(c4) > 50, false)
    OR coalesce(length(c5) > 50, false)
    OR coalesce(length(c6) > 50, false)
    OR (c7 IS NOT NULL AND cst_create_date IS NULL)) AS bad,
  CASE WHEN n <> 7 THEN 'field_count' ELSE 'bad_value' END AS reason
  FROM p),
r AS (SELECT file_name FROM b GROUP BY file_name HAVING count(*) FILTER (WHERE bad) > 10),
s AS (SELECT file_name,
    count(*) FILTER (WHERE line_no <> 1 AND t <> '') AS data_lines,
    count(*) FILTER (WHERE line_no <> 1 AND t <> '' AND bad) AS bad_lines
  FROM b GROUP BY file_name)
SELECT file_name, 'customers' AS kind, data_lines, bad_lines,
  CASE WHEN bad_lines > 10 THEN 0 ELSE data_lines - bad_lines END AS loaded_lines,
  CASE WHEN bad_lines > 10 THEN 'rejected' ELSE 'loaded' END AS status
FROM s)
UNION ALL
(WITH l AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS t FROM extract_lines
  WHERE starts_with(file_name, 'source_crm/sales_details_')),
f AS (SELECT *, string_split(t, ',') AS a FROM l WHERE true),
v AS (SELECT file_name, line_no, line, t, len(a) AS n,
    nullif(a[1], '') AS c1,
    nullif(a[2], '') AS c2,
    nullif(a[3], '') AS c3,
    nullif(a[4], '') AS c4,
    nullif(a[5], '') AS c5,
    nullif(a[6], '') AS c6,
    nullif(a[7], '') AS c7,
    nullif(a[8], '') AS c8,
    nullif(a[9], '') AS c9
  FROM f),
p AS (SELECT *,
    c1 AS sls_ord_num,
    c2 AS sls_prd_key,
    CASE WHEN regexp_matches(c3, '^-?[0-9]+$') THEN try_cast(c3 AS BIGINT) END AS sls_cust_id,
    CASE WHEN regexp_matches(c4, '^-?[0-9]+$') THEN try_cast(c4 AS INTEGER) END AS sls_order_dt,
    CASE WHEN regexp_matches(c5, '^-?[0-9]+$') THEN try_cast(c5 AS INTEGER) END AS sls_ship_dt,
    CASE WHEN regexp_matches(c6, '^-?[0-9]+$') THEN try_cast(c6 AS INTEGER) END AS sls_due_dt,
    CASE WHEN regexp_matches(c7, '^-?[0-9]+$') THEN try_cast(c7 AS INTEGER) END AS sls_sales,
    CASE WHEN regexp_matches(c8, '^-?[0-9]+$') THEN try_cast(c8 AS INTEGER) END AS sls_quantity,
    CASE WHEN regexp_matches(c9, '^-?[0-9]+$') THEN try_cast(c9 AS INTEGER) END AS sls_price
  FROM v),
b AS (SELECT *, (
    n <> 9
    OR coalesce(length(c1) > 50, false)
    OR coalesce(length(c2) > 50, false)
    OR (c3 IS NOT NULL AND sls_cust_id IS NULL)
    OR (c4 IS NOT NULL AND sls_order_dt IS NULL)
    OR (c5 IS NOT NULL AND sls_ship_dt IS NULL)
    OR (c6 IS NOT NULL AND sls_due_dt IS NULL)
    OR (c7 IS NOT NULL AND sls_sales IS NULL)
    OR (c8 IS NOT NULL AND sls_quantity IS NULL)
    OR (c9 IS NOT NULL AND sls_price IS NULL)) AS bad,
  CASE WHEN n <> 9 THEN 'field_count' ELSE 'bad_value' END AS reason
  FROM p),
r AS (SELECT file_name FROM b GROUP BY file_name HAVING count(*) FILTER (WHERE bad) > 10),
s AS (SELECT file_name,
    count(*) FILTER (WHERE line_no <> 1 AND t <> '') AS data_lines,
    count(*) FILTER (WHERE line_no <> 1 AND t <> '' AND bad) AS bad_lines
  FROM b GROUP BY file_name)
SELECT file_name, 'sales' AS kind, data_lines, bad_lines,
  CASE WHEN bad_lines > 10 THEN 0 ELSE data_lines - bad_lines END AS loaded_lines,
  CASE WHEN bad_lines > 10 THEN 'rejected' ELSE 'loaded' END AS status
FROM s)
) x
