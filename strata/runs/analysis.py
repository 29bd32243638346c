"""Runnable reports over a folder of source tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata.plans import analysis, silver
from strata.plans.silver import DEFAULT_AS_OF
from strata.sources.tables import read_source


def product_margin_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, cost and margin per product and year, at the cost valid on each order date."""
    return analysis.product_margin_by_year(silver.silver_sales(read_source(spark, source_dir, "crm_sales_details")),
                                           silver.silver_products(read_source(spark, source_dir, "crm_prd_info")))


def customer_rfm(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and sales scores of every buying customer."""
    return analysis.customer_rfm(silver.silver_sales(read_source(spark, source_dir, "crm_sales_details")),
                                 read_source(spark, source_dir, "crm_cust_info"), as_of.date())


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers of each first-order month come back, and what they spend."""
    return analysis.customer_retention(silver.silver_sales(read_source(spark, source_dir, "crm_sales_details")),
                                       read_source(spark, source_dir, "crm_cust_info"))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five products most often ordered with each product, for recommendations and bundles."""
    return analysis.companion_products(read_source(spark, source_dir, "crm_sales_details"))


def sales_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each load changed the sales of each order month, by new lines and by corrections."""
    loads = read_source(spark, source_dir, "crm_sales_loads")
    return analysis.sales_restatements(loads.select("load_date", "sls_line_num", *silver.cleanse_sales(loads)))
