"""strata: a layered (bronze, silver, gold) data warehouse on Spark."""

__version__ = "0.1.0"
