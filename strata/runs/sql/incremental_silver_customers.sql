-- Silver customers over the main extract and the batch together: newest record per id (NULL dates last, ties by cleansed then raw values), cleansed.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY cst_id
    ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST,
             trim(cst_firstname, ' ') ASC NULLS FIRST, trim(cst_lastname, ' ') ASC NULLS FIRST,
             CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'N/A' END ASC NULLS FIRST,
             CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'N/A' END ASC NULLS FIRST,
             cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST,
             cst_gndr ASC NULLS FIRST) AS rn
  FROM (SELECT * FROM crm_cust_info UNION ALL SELECT * FROM crm_cust_batch) u)
SELECT cst_id, cst_key,
  trim(cst_firstname, ' ') AS cst_firstname,
  trim(cst_lastname, ' ') AS cst_lastname,
  CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'N/A' END AS cst_marital_status,
  CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'N/A' END AS cst_gndr,
  cst_create_date,
  TIMESTAMP '2026-07-01 00:00:00' AS dwh_create_date
FROM ranked WHERE rn = 1
