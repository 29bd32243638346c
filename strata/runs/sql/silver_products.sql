-- Product versions: split key, default cost, product line labels, end = next start - 1 day.
SELECT prd_id,
  replace(substr(prd_key, 1, 5), '-', '_') AS cat_id,
  substr(prd_key, 7) AS prd_key,
  prd_nm,
  coalesce(prd_cost, 0) AS prd_cost,
  CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'MOUNTAIN' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
       WHEN 'T' THEN 'Touring' ELSE 'N/A' END AS prd_line,
  CAST(prd_start_dt AS DATE) AS prd_start_dt,
  CAST(lead(prd_start_dt) OVER (
    PARTITION BY upper(rtrim(prd_key, ' '))
    ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_key ASC NULLS FIRST, prd_nm ASC NULLS FIRST,
             prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST, prd_end_dt ASC NULLS FIRST) AS DATE) - 1 AS prd_end_dt,
  TIMESTAMP '2026-07-01 00:00:00' AS dwh_create_date
FROM crm_prd_info
