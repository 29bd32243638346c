-- uses: silver_customers, silver_demographics, silver_locations
-- Customer dimension: every matching ERP row joins; key in (id, other columns) order.
SELECT row_number() OVER (
    ORDER BY customer_id ASC NULLS FIRST, customer_number ASC NULLS FIRST, first_name ASC NULLS FIRST,
             last_name ASC NULLS FIRST, country ASC NULLS FIRST, gender ASC NULLS FIRST,
             birthdate ASC NULLS FIRST, create_date ASC NULLS FIRST) AS customer_key,
  *
FROM (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
    c.cst_lastname AS last_name, l.cntry AS country,
    coalesce(nullif(c.cst_gndr, 'N/A'), d.gen, 'N/A') AS gender,
    d.bdate AS birthdate, c.cst_create_date AS create_date
  FROM silver_customers c
  LEFT JOIN silver_demographics d ON upper(rtrim(d.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
  LEFT JOIN silver_locations l ON upper(rtrim(l.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
) x
