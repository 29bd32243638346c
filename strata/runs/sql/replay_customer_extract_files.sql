-- uses: ingest_customer_extracts
-- Lines appended when customer files are applied in file order with the high-water-mark rule.
WITH init AS (SELECT coalesce(max(cst_create_date), DATE '1900-01-01') AS m FROM crm_cust_info),
f AS (SELECT file_name, max(cst_create_date) AS fmax FROM ingest_customer_extracts GROUP BY file_name),
marks AS (
  SELECT file_name,
    greatest((SELECT m FROM init),
             coalesce(max(fmax) OVER (ORDER BY file_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                      (SELECT m FROM init))) AS mark
  FROM f)
SELECT i.* FROM ingest_customer_extracts i JOIN marks USING (file_name) WHERE i.cst_create_date > marks.mark
