"""From one layout of a display to the next: which facings stay, move, go and come."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfheat.operators import layout as lay


def longest_common(old: list[str | None], new: list[str | None]) -> list[tuple[int, int]]:
    """Positions of a longest sequence that both lists hold in the same order; None equals nothing.

    Of several, the one with the smallest old positions from the left, then the smallest new ones.
    """
    # lengths[i][j]: the most that old[i:] and new[j:] have in common.
    lengths = [[0] * (len(new) + 1) for _ in range(len(old) + 1)]
    for i in range(len(old) - 1, -1, -1):
        below, row = lengths[i + 1], lengths[i]
        for j in range(len(new) - 1, -1, -1):
            same = old[i] is not None and old[i] == new[j]
            row[j] = below[j + 1] + 1 if same else max(below[j], row[j + 1])
    pairs, j = [], 0
    for i, product in enumerate(old):
        if product is None or product not in new[j:]:
            continue
        # The product's nearest place leaves the most choice for the rest.
        at = new.index(product, j)
        if lengths[i + 1][at + 1] + 1 == lengths[i][j]:
            pairs.append((i, at))
            j = at + 1
    return pairs


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField("old", T.IntegerType()), T.StructField("new", T.IntegerType())])))
def _kept(old: pd.Series, new: pd.Series) -> pd.Series:
    return pd.Series([[{"old": i, "new": j} for i, j in longest_common(list(a), list(b))] for a, b in zip(old, new)])


def product_key() -> Column:
    """Equal for facings of one item, or of one readable code when the item is unknown; else NULL."""
    item = F.concat_ws("/", F.lit("item"), "item_pk", "item_cpk")
    return F.when(F.col("match_kind") != "none", item).when(F.col("scan_code").isNotNull(), F.concat_ws("/", F.lit("code"), "scan_code"))


def reset_worklist(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every facing of two layouts of each display once, as 'kept', 'moved', 'removed' or 'added'.

    ``old`` and ``new`` are identified facings. A shelf's facings are compared as a whole: those in
    the same order in both layouts stay where they are. A shelf holds at most one export file's facings.
    """
    value = F.struct("scan_code", "item_pk", "item_cpk")
    sides = [side.select(*lay.DISPLAY, "shelf", "slot", product_key().alias("product"), value.alias("value")) for side in (old, new)]
    shelves = [
        side.groupBy(*lay.DISPLAY, "shelf").agg(F.array_sort(F.collect_list(F.struct("slot", "product"))).alias(name))
        for side, name in zip(sides, ("old", "new"))
    ]
    kept = shelves[0].join(shelves[1], [*lay.DISPLAY, "shelf"]).withColumn("pair", F.explode(_kept("old.product", "new.product"))).select(
        *lay.DISPLAY, "shelf", F.get("old.slot", F.col("pair.old")).alias("old_slot"), F.get("new.slot", F.col("pair.new")).alias("new_slot"))

    def with_turns(side: DataFrame, name: str) -> DataFrame:
        """The side's facings with what pairs them: the place kept, or a number among the product's facings left over."""
        partner = "new_slot" if name == "old" else "old_slot"
        marked = side.join(kept.withColumnRenamed(f"{name}_slot", "slot"), [*lay.DISPLAY, "shelf", "slot"], "left")
        left_over = Window.partitionBy(*lay.DISPLAY, "product", F.col(partner).isNull()).orderBy("shelf", "slot")
        own = F.col("slot") if name == "old" else F.col(partner)
        return marked.select(
            *lay.DISPLAY, F.col(partner).isNotNull().alias("stays"), F.col("product"),
            F.when(F.col(partner).isNotNull(), F.struct("shelf", own.alias("turn"))).otherwise(
                F.struct(F.lit(0).alias("shelf"), F.row_number().over(left_over).alias("turn"))).alias("turn"),
            F.col("shelf").alias(f"{name}_shelf"), F.col("slot").alias(f"{name}_slot"), F.col("value").alias(f"{name}_value"))

    pairs = with_turns(sides[0], "old").join(with_turns(sides[1], "new"), [*lay.DISPLAY, "stays", "product", "turn"], "full")
    action = (F.when(F.col("stays"), "kept").when(F.col("new_shelf").isNull(), "removed")
              .when(F.col("old_shelf").isNull(), "added").otherwise("moved"))
    shown = F.coalesce("new_value", "old_value")
    code = F.coalesce("new_value.scan_code", "old_value.scan_code")
    return pairs.select(*lay.DISPLAY, "old_shelf", "old_slot", "new_shelf", "new_slot", action.alias("action"),
                        code.alias("scan_code"), shown["item_pk"].alias("item_pk"), shown["item_cpk"].alias("item_cpk"))
