"""The star schema as lasting views over silver.

A view holds no rows: each time it is read it shows the silver tables of that
moment.  Surrogate keys are therefore computed on reading.  Rows are numbered
within blocks that follow the order of the keys, and start behind the rows of
earlier blocks, so no task sorts a whole table.
"""

from __future__ import annotations

from strata.sources.warehouse import Warehouse

_NUMBERED = """
WITH found AS ({rows}),
counts AS (SELECT {block} AS block, count(*) AS n FROM found GROUP BY 1),
starts AS (SELECT block, sum(n) OVER (ORDER BY block NULLS FIRST) - n AS before FROM counts)
SELECT before + row_number() OVER (PARTITION BY block ORDER BY {order}) AS {key}, found.*
FROM found JOIN starts ON {block} <=> block
"""

_CUSTOMERS = """
SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name, c.cst_lastname AS last_name,
  l.cntry AS country, coalesce(nullif(c.cst_gndr, 'N/A'), d.gen, 'N/A') AS gender, d.bdate AS birthdate,
  c.cst_create_date AS create_date
FROM {silver_customers} c
LEFT JOIN {silver_demographics} d ON upper(rtrim(d.cid)) = upper(rtrim(c.cst_key))
LEFT JOIN {silver_locations} l ON upper(rtrim(l.cid)) = upper(rtrim(c.cst_key))
"""

_PRODUCTS = """
SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.cat_id AS category_id,
  c.cat AS category, c.subcat AS subcategory, c.maintenance, p.prd_cost AS cost, p.prd_line AS product_line,
  p.prd_start_dt AS start_date
FROM {silver_products} p LEFT JOIN {silver_categories} c ON upper(rtrim(c.id)) = upper(rtrim(p.cat_id))
WHERE p.prd_end_dt IS NULL
"""

_SALES = """
SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
  s.sls_ship_dt AS ship_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount, s.sls_quantity AS quantity,
  s.sls_price AS price
FROM {silver_sales} s
LEFT JOIN {dim_product} p ON upper(rtrim(p.product_number)) = upper(rtrim(s.sls_prd_key))
LEFT JOIN {dim_customers} c ON c.customer_id = s.sls_cust_id
"""


def _numbered(rows: str, key: str, block: str, order: list[str]) -> str:
    return _NUMBERED.format(rows=rows, key=key, block=block, order=", ".join(f"{c} NULLS FIRST" for c in order))


def star_views(warehouse: Warehouse) -> dict[str, str]:
    """The query of each view, in the order in which they are created."""
    silver = {name: warehouse.qualified("silver", name) for name in (
        "silver_customers", "silver_demographics", "silver_locations", "silver_products", "silver_categories", "silver_sales")}
    gold = {name: warehouse.qualified("gold", name) for name in ("dim_customers", "dim_product")}
    return {
        "dim_customers": _numbered(
            _CUSTOMERS.format(**silver), "customer_key", "customer_id div 65536",
            ["customer_id", "customer_number", "first_name", "last_name", "country", "gender", "birthdate", "create_date"]),
        "dim_product": _numbered(
            _PRODUCTS.format(**silver), "product_key", "struct(start_date, left(product_number, 5))",
            ["start_date", "product_number", "product_id", "product_name", "category_id", "category", "subcategory",
             "maintenance", "cost", "product_line"]),
        "fact_sales": _SALES.format(**silver, **gold),
    }


def publish_star_views(warehouse: Warehouse) -> list[str]:
    """Create or replace the three views; returns their names."""
    views = star_views(warehouse)
    for name, query in views.items():
        warehouse.publish_view("gold", name, query)
    return list(views)
