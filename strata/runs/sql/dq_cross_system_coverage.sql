-- uses: silver_customers, silver_demographics, silver_locations
WITH c AS (SELECT upper(rtrim(cst_key, ' ')) AS k FROM silver_customers),
d AS (SELECT upper(rtrim(cid, ' ')) AS k FROM silver_demographics),
l AS (SELECT upper(rtrim(cid, ' ')) AS k FROM silver_locations)
SELECT 'erp_cust_az12' AS source,
  (SELECT count(*) FROM c WHERE k IN (SELECT k FROM d WHERE k IS NOT NULL)) AS matched_customers,
  (SELECT count(*) FROM c WHERE k IS NULL OR k NOT IN (SELECT k FROM d WHERE k IS NOT NULL)) AS unmatched_customers,
  (SELECT count(*) FROM d WHERE k IS NULL OR k NOT IN (SELECT k FROM c WHERE k IS NOT NULL)) AS orphan_rows
UNION ALL
SELECT 'erp_loc_a101',
  (SELECT count(*) FROM c WHERE k IN (SELECT k FROM l WHERE k IS NOT NULL)),
  (SELECT count(*) FROM c WHERE k IS NULL OR k NOT IN (SELECT k FROM l WHERE k IS NOT NULL)),
  (SELECT count(*) FROM l WHERE k IS NULL OR k NOT IN (SELECT k FROM c WHERE k IS NOT NULL))
