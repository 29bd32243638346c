-- Typed rows of accepted customer extract files.
WITH l AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS t FROM extract_lines
  WHERE starts_with(file_name, 'source_crm/cust_info_')),
f AS (SELECT *, string_split(t, ',') AS a FROM l WHERE line_no <> 1 AND t <> ''),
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
r AS (SELECT file_name FROM b GROUP BY file_name HAVING count(*) FILTER (WHERE bad) > 10)
SELECT file_name, line_no, cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date FROM b
WHERE NOT bad AND file_name NOT IN (SELECT file_name FROM r)
