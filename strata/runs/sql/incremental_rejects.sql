-- Batch rows the high-water-mark append drops, with the reason.
WITH m AS (SELECT coalesce(max(cst_create_date), DATE '1900-01-01') AS mark FROM crm_cust_info)
SELECT b.cst_id, b.cst_key, b.cst_create_date, m.mark,
  CASE WHEN b.cst_create_date IS NULL THEN 'null_date' WHEN b.cst_create_date = m.mark THEN 'on_mark' ELSE 'late' END AS reason
FROM crm_cust_batch b, m
WHERE b.cst_create_date IS NULL OR b.cst_create_date <= m.mark
