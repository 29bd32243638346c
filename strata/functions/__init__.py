"""Column builders: the scalar rules of the warehouse as Spark expressions."""

from strata.functions.codes import (
    NOT_AVAILABLE,
    map_code,
    map_country,
    map_crm_gender,
    map_erp_gender,
    map_marital_status,
    map_product_line,
    normalised_code,
    prefer_known,
)
from strata.functions.dates import int_date_cause, not_after, parse_int_date, to_day
from strata.functions.measures import breaks_sales_identity, repair_price, repair_sales
from strata.functions.text import (
    fold,
    has_surrounding_spaces,
    remove_all,
    split_key_head,
    split_key_tail,
    strip_prefix_ci,
    text_length,
    trim_spaces,
)

__all__ = [
    "NOT_AVAILABLE", "breaks_sales_identity", "fold", "has_surrounding_spaces", "int_date_cause",
    "map_code", "map_country", "map_crm_gender", "map_erp_gender", "map_marital_status",
    "map_product_line", "normalised_code", "not_after", "parse_int_date", "prefer_known",
    "remove_all", "repair_price", "repair_sales", "split_key_head", "split_key_tail",
    "strip_prefix_ci", "text_length", "to_day", "trim_spaces",
]
