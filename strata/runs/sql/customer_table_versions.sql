-- Versions replaced within 90 days of the latest load, the first and the current one.
WITH loads AS (SELECT DISTINCT load_date FROM crm_cust_loads),
versions AS (SELECT load_date, lead(load_date) OVER (ORDER BY load_date) AS replaced, min(load_date) OVER () AS pinned,
               max(load_date) OVER () AS latest FROM loads),
kept AS (SELECT load_date FROM versions WHERE replaced IS NULL OR latest - replaced <= 90 OR load_date = pinned),
newest AS (
  SELECT v.load_date, c.cst_id, max(c.cst_create_date) AS created
  FROM kept v JOIN crm_cust_loads c ON c.load_date <= v.load_date GROUP BY ALL)
SELECT load_date AS version_date, count(*) AS rows, max(created) AS newest_create_date FROM newest GROUP BY load_date
