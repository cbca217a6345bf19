"""Totals at several levels of detail at once, each item counted once per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ITEM_KEY = ["item_pk", "item_cpk"]
# From the whole chain to a single shelf; each level adds one column to those above it.
LEVELS = {"chain": None, "region": "region", "store": "store_id", "display": "display_id", "shelf": "shelf"}


def totals_by_level(facings: DataFrame) -> DataFrame:
    """facings, items and units of every group of each level.

    ``facings`` has region, store, display, shelf, item, match_kind and the item's ``units`` in its store. However many
    facings of a group show an item, its units in a store count once. All levels come from one pass with grouping
    sets over facings that are first reduced to one row per shelf and item.
    """
    columns = [column for column in LEVELS.values() if column]
    known = F.col("match_kind") != "none"
    item = [F.when(known, F.col(column)).alias(column) for column in ITEM_KEY]
    # The store that a total belongs to stays beside the levels, which blank their own store column.
    per_shelf = facings.groupBy(*columns, F.col("store_id").alias("seller"), *item).agg(
        F.count(F.lit(1)).alias("facings"), F.max("units").alias("units"))
    inner = ["seller", *ITEM_KEY]
    sets = [[*columns[:depth], *inner] for depth in range(len(LEVELS))]
    # A region may itself be NULL, so the level is told by which columns are grouped.
    blanks = sum((F.grouping(column) for column in columns), F.lit(0))
    per_item = per_shelf.groupingSets([[F.col(c) for c in group] for group in sets], *columns, *inner).agg(
        blanks.alias("blanks"), F.sum("facings").alias("facings"), F.max("units").alias("units"))
    over_stores = per_item.groupBy("blanks", *columns, *ITEM_KEY).agg(F.sum("facings").alias("facings"), F.sum("units").alias("units"))
    identified = F.col("item_pk").isNotNull()
    totals = over_stores.groupBy("blanks", *columns).agg(
        F.sum("facings").alias("facings"), F.count_if(identified).alias("items"),
        F.coalesce(F.sum(F.when(identified, F.col("units"))), F.lit(0)).cast("decimal(28,3)").alias("units"))
    level = F.element_at(F.array(*map(F.lit, LEVELS)), (len(LEVELS) - F.col("blanks")).cast("int"))
    return totals.select(level.alias("level"), *columns, "facings", "items", "units")
