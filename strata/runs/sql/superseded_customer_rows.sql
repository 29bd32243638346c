-- Bronze customer rows not kept by deduplication (same tie-break as silver_customers).
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY cst_id
    ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST,
             trim(cst_firstname, ' ') ASC NULLS FIRST, trim(cst_lastname, ' ') ASC NULLS FIRST,
             CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'N/A' END ASC NULLS FIRST,
             CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'N/A' END ASC NULLS FIRST,
             cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST,
             cst_gndr ASC NULLS FIRST) AS rn
  FROM crm_cust_info)
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date
FROM ranked WHERE rn > 1
