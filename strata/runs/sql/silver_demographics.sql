-- ERP demographics: NAS prefix removed, future birth dates blanked, gender labelled.
SELECT CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS cid,
  CASE WHEN bdate <= DATE '2026-07-01' THEN bdate END AS bdate,
  CASE upper(trim(gen, ' ')) WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female'
       WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male' ELSE 'N/A' END AS gen,
  TIMESTAMP '2026-07-01 00:00:00' AS dwh_create_date
FROM erp_cust_az12
