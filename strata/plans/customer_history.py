"""Type 2 history of customer attributes over the loads that delivered them.

Customer and location extracts arrive separately, and a load names only some
customers.  From each load one record per customer and one country per key
are kept; the history follows from all of them, in whatever order they came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import fold, map_country, map_crm_gender, map_marital_status, remove_all
from strata.operators.lookup import left_lookup

ATTRIBUTES = ("marital_status", "gender", "country")


def newest_records(records: DataFrame) -> DataFrame:
    """One record per customer and load: the one created last; of those the
    highest key, marital status and gender.  NULL is lowest."""
    newest = F.max(F.struct("cst_create_date", "cst_key", "marital_status", "gender")).alias("newest")
    return records.groupBy("customer_id", "load_date").agg(newest).select("customer_id", "load_date", "newest.*")


def customer_records(loads: DataFrame) -> DataFrame:
    """The labelled records of customer loads; those without an id are left out."""
    return newest_records(loads.filter(F.col("cst_id").isNotNull()).select(
        F.col("cst_id").alias("customer_id"), "load_date", "cst_create_date", "cst_key",
        map_marital_status("cst_marital_status").alias("marital_status"), map_crm_gender("cst_gndr").alias("gender")))


def highest_countries(places: DataFrame) -> DataFrame:
    """One country per folded customer key and load."""
    return places.groupBy("place", "located").agg(F.max("country").alias("country"))


def customer_places(loads: DataFrame) -> DataFrame:
    """The countries that location loads give for each folded customer key."""
    conformed = loads.select(remove_all("cid", "-").alias("cid"), F.col("load_date").alias("located"),
                             map_country("cntry").alias("country"))
    return highest_countries(conformed.select(fold("cid").alias("place"), "located", "country")
                             .filter(F.col("place").isNotNull()))


def customer_history(records: DataFrame, places: DataFrame) -> DataFrame:
    """One row per customer and period of unchanged attributes.

    A customer has the attributes of its latest record, and the latest
    country known for that record's key.  Records and countries meet only
    where their times overlap.  A group holds at most as many rows as there
    are loads.
    """
    by_load = Window.partitionBy("customer_id").orderBy("load_date")
    held = records.withColumn("next_load", F.lead("load_date").over(by_load)).withColumn("match", fold("cst_key"))
    by_place = Window.partitionBy("place").orderBy("located")
    places = places.withColumn("next_located", F.lead("located").over(by_place))
    in_time = ((F.col("next_load").isNull() | (F.col("located") < F.col("next_load")))
               & (F.col("next_located").isNull() | (F.col("next_located") > F.col("load_date"))))
    located = held.join(places, (F.col("match") == F.col("place")) & in_time, "left")
    # A record counts from its own load on, without a country until one is known.
    unknown = F.struct(F.col("load_date").alias("start_date"), F.lit(None).cast("date").alias("located"),
                       F.lit(None).cast("string").alias("country"))
    known = F.struct(F.greatest("load_date", "located").alias("start_date"), "located", "country")
    states = (located.select("customer_id", "marital_status", "gender", F.explode(F.array(unknown, known)).alias("at"))
              .groupBy("customer_id", "at.start_date")
              .agg(F.max(F.struct("at.located", "at.country", "marital_status", "gender")).alias("state"))
              .select("customer_id", "start_date", "state.*"))

    by_start = Window.partitionBy("customer_id").orderBy("start_date")
    values = F.struct(*ATTRIBUTES)
    changes = states.withColumn("same", values.eqNullSafe(F.lag(values).over(by_start))).filter(~F.col("same"))
    return changes.select("customer_id", *ATTRIBUTES, "start_date",
                          F.date_sub(F.lead("start_date").over(by_start), 1).alias("end_date"))


def as_ordered(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Sales lines with the attributes that their customer had on the order date.

    Orders before a customer's first period take that one.  Without a date or
    a history the attributes are NULL.  A line meets its customer's periods as
    one array, so lines don't multiply, however often a customer changed.
    """
    timelines = periods.groupBy(F.col("customer_id").alias("_customer")).agg(
        F.sort_array(F.collect_list(F.struct("start_date", *ATTRIBUTES))).alias("_periods"))  # at most one per load
    begun = F.filter("_periods", lambda p: p["start_date"] <= F.col("order_date"))
    valid = F.when(F.col("order_date").isNotNull(),
                   F.coalesce(F.try_element_at(begun, F.lit(-1)), F.try_element_at("_periods", F.lit(1))))
    return (left_lookup(lines, timelines, F.col("customer_id"), "_customer").withColumn("_valid", valid)
            .select(*lines.columns, F.col("_valid.start_date").alias("version_start"),
                    *[F.col(f"_valid.{a}").alias(a) for a in ATTRIBUTES]))
