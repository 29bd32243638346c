"""Code-to-label mappings.

Every mapping normalises the raw code (outer spaces removed, upper-cased),
looks it up in a small literal table, and falls back to a default.  The
tables below are the business vocabulary of the warehouse.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.util import as_col

NOT_AVAILABLE = "N/A"

# Marital status codes of the CRM customer extract and their labels.
MARITAL_STATUS = {"S": "Single", "M": "Married"}

# CRM gender codes; only single letters are recognised.
CRM_GENDER = {"F": "Female", "M": "Male"}

# ERP gender values: letters and full words, in any letter case.
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}

# CRM product line codes and their labels (MOUNTAIN is upper case by design).
PRODUCT_LINE = {"M": "MOUNTAIN", "R": "Road", "S": "Other Sales", "T": "Touring"}

# ERP country codes that are replaced by a country name.
COUNTRY = {"DE": "Germany", "US": "United States", "USA": "United States"}


def normalised_code(c: Column | str) -> Column:
    """Code with surrounding spaces removed and upper-cased."""
    return F.upper(F.trim(as_col(c)))


def map_code(c: Column | str, mapping: Mapping[str, str],
             default: Column | str | None = NOT_AVAILABLE) -> Column:
    """Label for a code; ``default`` for unknown codes and NULL.

    ``mapping`` keys are upper-case.  ``default`` may be a column, for
    mappings that keep unknown values.
    """
    key = normalised_code(c)
    expr = None
    for code, label in mapping.items():
        expr = (F.when(key == code, F.lit(label)) if expr is None
                else expr.when(key == code, F.lit(label)))
    fallback = default if isinstance(default, Column) else F.lit(default)
    return fallback if expr is None else expr.otherwise(fallback)


def map_marital_status(c: Column | str) -> Column:
    return map_code(c, MARITAL_STATUS)


def map_crm_gender(c: Column | str) -> Column:
    return map_code(c, CRM_GENDER)


def map_erp_gender(c: Column | str) -> Column:
    return map_code(c, ERP_GENDER)


def map_product_line(c: Column | str) -> Column:
    return map_code(c, PRODUCT_LINE)


def map_country(c: Column | str) -> Column:
    """Country name for a code; blank or NULL gives N/A; other values are
    kept with outer spaces removed and their letter case unchanged."""
    trimmed = F.trim(as_col(c))
    keep = F.when(trimmed.isNull() | (trimmed == ""), F.lit(NOT_AVAILABLE)).otherwise(trimmed)
    return map_code(c, COUNTRY, keep)


def prefer_known(master: Column | str, fallback: Column | str) -> Column:
    """Master value unless it is N/A or NULL, then the fallback, then N/A."""
    return F.coalesce(F.nullif(as_col(master), F.lit(NOT_AVAILABLE)), as_col(fallback),
                      F.lit(NOT_AVAILABLE))
