"""Repairs of sales amounts.

Both repairs read the raw values of the same line, so they can disagree on a
line where two of the three measures are wrong; the quality checks report
such lines.  Arithmetic runs in 64 bits and is narrowed back to the stored
32-bit type, which fails loudly on overflow instead of wrapping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.util import as_col


def repair_price(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Positive raw price, else raw sales / quantity truncated toward zero
    (NULL when quantity is 0 or either value is NULL)."""
    sales, quantity, price = as_col(sales), as_col(quantity), as_col(price)
    derived = F.try_divide(sales.cast("bigint"), F.nullif(quantity, F.lit(0)).cast("bigint"))
    truncated = F.when(derived < 0, F.ceil(derived)).otherwise(F.floor(derived))
    return F.when(price > 0, price).otherwise(truncated.cast("int"))


def expected_sales(quantity: Column | str, price: Column | str) -> Column:
    return as_col(quantity).cast("bigint") * F.abs(as_col(price).cast("bigint"))


def repair_sales(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Quantity times absolute raw price when raw sales is missing, not
    positive or inconsistent; otherwise raw sales.  A positive raw sales is
    kept when quantity or price is missing."""
    sales = as_col(sales)
    expected = expected_sales(quantity, price)
    bad = sales.isNull() | (sales <= 0) | (sales.cast("bigint") != expected)
    return F.when(bad, expected.cast("int")).otherwise(sales)


def breaks_sales_identity(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Sales unequal to quantity times price, or any measure missing or not
    positive.  Always true or false, never NULL."""
    s, q, p = as_col(sales), as_col(quantity), as_col(price)
    return (s.isNull() | q.isNull() | p.isNull()
            | (s <= 0) | (q <= 0) | (p <= 0)
            | (s.cast("bigint") != q.cast("bigint") * p.cast("bigint")))
