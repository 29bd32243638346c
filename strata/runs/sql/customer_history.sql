-- Every customer's attributes on every load date, then one row per run of equal values.
WITH dates AS (
  SELECT load_date FROM crm_cust_loads UNION SELECT load_date FROM erp_loc_loads),
labelled AS (
  SELECT load_date, cst_id, cst_key, cst_create_date,
    CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'N/A' END AS marital_status,
    CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'N/A' END AS gender
  FROM crm_cust_loads WHERE cst_id IS NOT NULL),
records AS (
  SELECT * FROM labelled
  QUALIFY row_number() OVER (PARTITION BY load_date, cst_id ORDER BY cst_create_date DESC NULLS LAST,
    cst_key DESC NULLS LAST, marital_status DESC, gender DESC) = 1),
places AS (
  SELECT load_date, upper(rtrim(replace(cid, '-', ''), ' ')) AS place,
    max(CASE WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
             WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
             WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'N/A'
             ELSE trim(cntry, ' ') END) AS country
  FROM erp_loc_loads GROUP BY ALL),
daily AS (
  SELECT d.load_date, r.cst_id, r.cst_key, r.marital_status, r.gender
  FROM dates d JOIN records r ON r.load_date <= d.load_date
  QUALIFY row_number() OVER (PARTITION BY d.load_date, r.cst_id ORDER BY r.load_date DESC) = 1),
located AS (
  SELECT y.load_date, y.cst_id, y.marital_status, y.gender, p.country
  FROM daily y LEFT JOIN places p ON p.place = upper(rtrim(y.cst_key, ' ')) AND p.load_date <= y.load_date
  QUALIFY row_number() OVER (PARTITION BY y.load_date, y.cst_id ORDER BY p.load_date DESC NULLS LAST) = 1),
marked AS (
  SELECT *, row_number() OVER w = 1 OR lag(marital_status) OVER w IS DISTINCT FROM marital_status
    OR lag(gender) OVER w IS DISTINCT FROM gender OR lag(country) OVER w IS DISTINCT FROM country AS changed
  FROM located WINDOW w AS (PARTITION BY cst_id ORDER BY load_date))
SELECT cst_id AS customer_id, marital_status, gender, country, load_date AS start_date,
  CAST(lead(load_date) OVER (PARTITION BY cst_id ORDER BY load_date) - 1 AS DATE) AS end_date
FROM marked WHERE changed
