"""Declared layouts of the warehouse tables.

A layout is an ordered list of columns with their Spark type and, for text,
the declared maximum length.  Extract files bind to a layout by position;
table writes bind by name, and bronze tables refuse text longer than declared.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

TEXT_LENGTH = 50
LONG_TEXT_LENGTH = 100


@dataclass(frozen=True)
class Column:
    name: str
    type: T.DataType
    max_length: int | None = None


@dataclass(frozen=True)
class Layout:
    name: str
    columns: tuple[Column, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.type, True) for c in self.columns])

    @property
    def text_limits(self) -> dict[str, int]:
        return {c.name: c.max_length for c in self.columns if c.max_length is not None}

    def ddl(self) -> str:
        """Column list for CREATE TABLE, with VARCHAR lengths."""
        parts = []
        for c in self.columns:
            sql_type = f"VARCHAR({c.max_length})" if c.max_length else c.type.simpleString()
            parts.append(f"`{c.name}` {sql_type}")
        return ", ".join(parts)


def _text(name: str, n: int = TEXT_LENGTH) -> Column:
    return Column(name, T.StringType(), n)


def _col(name: str, t: T.DataType) -> Column:
    return Column(name, t)


LONG = T.LongType()
INT = T.IntegerType()
DATE = T.DateType()
TS = T.TimestampNTZType()

# Bronze: typed, uncleaned copies of the source extracts.
CRM_CUST_INFO = Layout("crm_cust_info", (
    _col("cst_id", LONG), _text("cst_key"), _text("cst_firstname"), _text("cst_lastname"),
    _text("cst_marital_status"), _text("cst_gndr"), _col("cst_create_date", DATE)))

CRM_PRD_INFO = Layout("crm_prd_info", (
    _col("prd_id", LONG), _text("prd_key"), _text("prd_nm"), _col("prd_cost", INT),
    _text("prd_line"), _col("prd_start_dt", TS), _col("prd_end_dt", TS)))

CRM_SALES_DETAILS = Layout("crm_sales_details", (
    _text("sls_ord_num"), _text("sls_prd_key"), _col("sls_cust_id", LONG),
    _col("sls_order_dt", INT), _col("sls_ship_dt", INT), _col("sls_due_dt", INT),
    _col("sls_sales", INT), _col("sls_quantity", INT), _col("sls_price", INT)))

ERP_CUST_AZ12 = Layout("erp_cust_az12", (_text("cid"), _col("bdate", DATE), _text("gen")))

ERP_LOC_A101 = Layout("erp_loc_a101", (_text("cid"), _text("cntry")))

ERP_PX_CAT_G1V2 = Layout("erp_px_cat_g1v2", (
    _text("id"), _text("cat"), _text("subcat"), _text("maintenance")))

CUST_CONTACTS = Layout("cust_contacts", (
    _text("customerid"), _text("name", LONG_TEXT_LENGTH), _text("email", LONG_TEXT_LENGTH),
    _col("updatedate", TS)))

CUST_CONTACT_UPDATES = Layout("cust_contact_updates", CUST_CONTACTS.columns)

CRM_CUST_BATCH = Layout("crm_cust_batch", CRM_CUST_INFO.columns)

# The six extracts of a full bronze load, in load order (CRM first).
BRONZE_LOAD_ORDER = (CRM_CUST_INFO, CRM_PRD_INFO, CRM_SALES_DETAILS,
                     ERP_CUST_AZ12, ERP_LOC_A101, ERP_PX_CAT_G1V2)

BRONZE = {t.name: t for t in (*BRONZE_LOAD_ORDER, CUST_CONTACTS, CUST_CONTACT_UPDATES,
                              CRM_CUST_BATCH)}

_AUDIT = _col("dwh_create_date", TS)

# Silver: cleaned tables, each stamped with its load time.
SILVER_CUSTOMERS = Layout("silver_customers", (*CRM_CUST_INFO.columns, _AUDIT))

SILVER_PRODUCTS = Layout("silver_products", (
    _col("prd_id", LONG), _text("cat_id"), _text("prd_key"), _text("prd_nm"),
    _col("prd_cost", INT), _text("prd_line"), _col("prd_start_dt", DATE),
    _col("prd_end_dt", DATE), _AUDIT))

SILVER_SALES = Layout("silver_sales", (
    _text("sls_ord_num"), _text("sls_prd_key"), _col("sls_cust_id", LONG),
    _col("sls_order_dt", DATE), _col("sls_ship_dt", DATE), _col("sls_due_dt", DATE),
    _col("sls_sales", INT), _col("sls_quantity", INT), _col("sls_price", INT), _AUDIT))

# Sales lines that keep their number and the load they came with, so that corrections find them.
SALES_LINES = Layout("silver_sales_lines", (
    _text("sls_ord_num"), _col("sls_line_num", LONG), _col("load_date", DATE), *SILVER_SALES.columns[1:]))

CUSTOMER_KEYS = Layout("customer_keys", (
    _col("customer_id", LONG), _col("customer_key", LONG), _col("first_load_date", DATE)))

# What customer and location loads said, and the periods that follow from it.
CUSTOMER_RECORDS = Layout("customer_load_records", (
    _col("customer_id", LONG), _col("load_date", DATE), _col("cst_create_date", DATE), _text("cst_key"),
    _text("marital_status"), _text("gender")))

CUSTOMER_PLACES = Layout("customer_load_places", (_text("place"), _col("located", DATE), _text("country")))

CUSTOMER_PERIODS = Layout("customer_history", (
    _col("customer_id", LONG), _text("marital_status"), _text("gender"), _text("country"),
    _col("start_date", DATE), _col("end_date", DATE)))

SILVER_DEMOGRAPHICS = Layout("silver_demographics", (
    _text("cid"), _col("bdate", DATE), _text("gen"), _AUDIT))

SILVER_LOCATIONS = Layout("silver_locations", (_text("cid"), _text("cntry"), _AUDIT))

SILVER_CATEGORIES = Layout("silver_categories", (*ERP_PX_CAT_G1V2.columns, _AUDIT))

SILVER_LOAD_ORDER = (SILVER_CUSTOMERS, SILVER_PRODUCTS, SILVER_SALES,
                     SILVER_DEMOGRAPHICS, SILVER_LOCATIONS, SILVER_CATEGORIES)

# Gold: the star schema.
DIM_CUSTOMERS = Layout("dim_customers", (
    _col("customer_key", LONG), _col("customer_id", LONG), _text("customer_number"),
    _text("first_name"), _text("last_name"), _text("country"), _text("gender"),
    _col("birthdate", DATE), _col("create_date", DATE)))

DIM_PRODUCT = Layout("dim_product", (
    _col("product_key", LONG), _col("product_id", LONG), _text("product_number"),
    _text("product_name"), _text("category_id"), _text("category"), _text("subcategory"),
    _text("maintenance"), _col("cost", INT), _text("product_line"), _col("start_date", DATE)))

FACT_SALES = Layout("fact_sales", (
    _text("order_number"), _col("product_key", LONG), _col("customer_key", LONG),
    _col("order_date", DATE), _col("ship_date", DATE), _col("due_date", DATE),
    _col("sales_amount", INT), _col("quantity", INT), _col("price", INT)))

# Sales lines with their customer as of the order date.  The load date tells which version of a line is newer.
HISTORICAL_SALES = Layout("historical_fact_sales", (
    _text("order_number"), _col("line_number", LONG), _text("product_number"), _col("customer_id", LONG),
    _col("order_date", DATE), _col("sales_amount", INT), _col("quantity", INT), _col("price", INT),
    _col("version_start", DATE), _text("marital_status"), _text("gender"), _text("country"), _col("load_date", DATE)))

GOLD_PUBLISH_ORDER = (DIM_CUSTOMERS, DIM_PRODUCT, FACT_SALES)
